"""Find credentials by patterns and by a battery of randomness tests, in built-in functions alone.

Any long run of key characters is assigned the smallest encoding that holds it, and tested against
uniform draws from that alphabet: chi-squared on its symbol counts, the number of runs of digits,
capitals, small letters and signs, and the serial correlation of its symbol values.

Short strings pass such tests for lack of evidence, so passing is not enough. The departure of ordinary
text from randomness grows with the root of its length, and a candidate's p-value is the chance that
ordinary text of that length looks as random as it does. The Benjamini-Hochberg procedure then controls
the share of false discoveries among the candidates of each document. No secret enters a shuffle.

A key may be joined to other text by a sign, so a run's long parts between signs are tested too, each in
its own encoding. A part is a candidate beside its run, unless the run is convincing and no weaker than it.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boughline.llm.expressions import accumulate, evaluate_once
from boughline.llm.rows import select_identity_and_text


class Pattern(NamedTuple):
    """A kind of secret: a whole match of ``regex``, if its ``group`` has at least ``least_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    least_length: int = 1


BASE_PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"

# The alphabets in which keys are written, smallest first, each in the order of its symbol values.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
CHARACTER_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "+/-_")

# Numbers, and words with or without signs between them, are in no encoding.
_PLAIN_TOKEN_PATTERN = "^(?:[0-9+/_-]+|[A-Z+/_-]+|[A-Z]?[a-z+/_-]+)$"
# The ways to cut a run: at which signs, and which sign a part must hold so that no other way gives it too.
_SPLIT_RULES = (("[_-]", "/"), ("[+/]", "[_-]"), ("[/_-]", "[+]"), ("[+/_-]", ""))
# The 99.99% quantile of chi-squared with three degrees of freedom, one for each test.
_MAX_DEVIATION = 21.11


@dataclass(frozen=True)
class RandomnessTestConfig:
    """The shortest candidate, the false-discovery rate, and how far ordinary text departs from randomness.

    Ordinary text of ``n`` characters is taken to lie ``structure * sqrt(n)`` standard deviations away.
    """

    least_length: int = 16
    false_discovery_rate: float = 0.05
    structure: float = 0.8


DEFAULT_RANDOMNESS_CONFIG = RandomnessTestConfig()


def find_secrets(
    docs: DataFrame,
    patterns: tuple[Pattern, ...] = BASE_PATTERNS,
    battery: RandomnessTestConfig = DEFAULT_RANDOMNESS_CONFIG,
) -> DataFrame:
    """Return every row's ``doc_id`` and ``spans``, ordered by start and then by kind as listed, ``random`` last.

    A span has ``kind``, ``start`` and ``end`` in code points with the end excluded, and for the kind
    ``random`` also ``encoding`` and ``p_value``. Each kind is matched leftmost without overlap and on
    its own, so one secret may be reported under several. A null or empty text has no spans, repeated
    rows are repeated in the result, a null id is passed on, and no documents give no rows. Discoveries
    that overlap within a run form one span, with the encoding and p-value of the longest.
    """
    patterns = (
        *patterns,
        Pattern(RANDOM_KIND, f"[A-Za-z0-9+/_-]{{{battery.least_length},}}"),
    )
    tested = _with_randomness_tests(
        _explode_token_parts(
            _extract_matches(select_identity_and_text(docs), patterns), battery
        ),
        battery,
    )
    facts = [
        "identity",
        "place",
        "kind",
        "advance",
        "rest",
        "length",
        "is_part",
        "is_long_enough",
    ]
    matches = tested.groupBy(*facts, "encoding", "passes", "p_value").agg(
        F.count("*").alias("copies")
    )

    judged = _merge_overlapping_secrets(
        _classify_matches(matches.repartition("identity"), battery)
    )
    span = F.expr(
        "if(is_secret, struct(start, place, kind, end, encoding, p_value), NULL)"
    )
    spans = F.transform(
        F.sort_array(F.collect_list(span)), lambda one: one.dropFields("place")
    )
    scanned = judged.groupBy("identity").agg(
        spans.alias("spans"), F.max("copies").alias("copies")
    )
    return scanned.withColumn("copy", F.expr("explode(sequence(1, copies))")).select(
        "identity.doc_id", "spans"
    )


def _extract_matches(texts: DataFrame, patterns: tuple[Pattern, ...]) -> DataFrame:
    """Return a row per match, or one of nulls for a text without any.

    ``advance`` is the distance from the end of the kind's previous match to the end of this one.
    """
    found = {
        f"found_{one.kind}": F.regexp_extract_all("text", F.lit(one.regex), 0)
        for one in patterns
    }

    def described(pattern: Pattern) -> Column:
        def describe(match: Column, gap: Column) -> Column:
            length = F.length(
                F.regexp_extract(match, pattern.regex, pattern.group)
                if pattern.group
                else match
            )
            return F.struct(
                F.lit(pattern.kind).alias("kind"),
                (F.length(gap) + F.length(match)).alias("advance"),
                F.length(match).alias("length"),
                (length >= pattern.least_length).alias("is_long_enough"),
                F.when(
                    F.lit(pattern.kind == RANDOM_KIND)
                    & ~match.rlike(_PLAIN_TOKEN_PATTERN),
                    match,
                ).alias("token"),
            )

        matches = F.col(f"found_{pattern.kind}")
        searched = F.when(F.size(matches) > 0, F.col("text")).otherwise("")
        return F.zip_with(
            matches,
            F.slice(F.split(searched, pattern.regex), 1, F.size(matches)),
            describe,
        )

    return (
        texts.select("identity", "text", evaluate_once(**found))
        .select(
            "identity",
            F.posexplode_outer(F.concat(*map(described, patterns))).alias(
                "place", "match"
            ),
        )
        .select("identity", "place", "match.*")
    )


def _explode_token_parts(
    matches: DataFrame, battery: RandomnessTestConfig
) -> DataFrame:
    """Add a row for each long part of a ``token``. ``rest`` is the distance from its end to the end of the match."""

    def row(token: Column, length: Column, rest: Column, is_part: bool) -> Column:
        fields = {
            "token": token,
            "length": length,
            "rest": rest,
            "is_part": F.lit(is_part),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def parts(pieces: Column, sign: str) -> Column:
        def is_tested(part: Column) -> Column:
            is_long = part.length.between(battery.least_length, F.col("length") - 1)
            return (
                is_long
                & part.token.rlike(sign)
                & ~part.token.rlike(_PLAIN_TOKEN_PATTERN)
            )

        remaining = accumulate(
            pieces, F.col("length"), lambda left, piece: left - F.length(piece) - 1
        )
        rows = F.zip_with(
            pieces,
            remaining,
            lambda one, left: row(one, F.length(one), left - F.length(one), True),
        )
        return F.filter(rows, is_tested)

    pieces = {
        f"pieces_{number}": F.split("token", signs)
        for number, (signs, _) in enumerate(_SPLIT_RULES)
    }
    whole = F.array(row(F.col("token"), F.col("length"), F.lit(0), False))
    cut = F.concat(
        whole,
        *(
            parts(F.col(name), sign)
            for name, (_, sign) in zip(pieces, _SPLIT_RULES, strict=True)
        ),
    )
    return matches.select("*", evaluate_once(**pieces)).select(
        *matches.drop("token", "length").columns,
        F.inline(F.when(F.col("token").rlike("[+/_-]"), cut).otherwise(whole)),
    )


def _classify_matches(matches: DataFrame, battery: RandomnessTestConfig) -> DataFrame:
    """Add each row's ``end`` and whether it ``is_secret``."""
    of_match = Window.partitionBy("identity", "place")
    convincing = F.expr(
        f"min(if(passes AND NOT is_part AND p_value <= {battery.false_discovery_rate}, p_value, NULL))"
    )
    matches = matches.withColumn("bar", convincing.over(of_match)).filter(
        "NOT is_part OR bar IS NULL OR p_value < bar"
    )

    of_kind = Window.partitionBy("identity", "kind").orderBy("place")
    end = F.expr("sum(if(is_part, 0, advance))").over(of_kind) - F.col("rest")
    candidates = Window.partitionBy("identity", F.isnull("p_value"))
    step = battery.false_discovery_rate * F.cume_dist().over(
        candidates.orderBy("p_value")
    )
    is_secret = F.expr(
        f"if(kind = '{RANDOM_KIND}', passes AND p_value <= cutoff, is_long_enough)"
    )
    return (
        matches.withColumns({"end": end, "step": step})
        .withColumn(
            "cutoff", F.expr("max(if(p_value <= step, p_value, NULL))").over(candidates)
        )
        .withColumn("is_secret", is_secret)
    )


def _merge_overlapping_secrets(judged: DataFrame) -> DataFrame:
    """Unite the secrets that overlap within a match.

    A secret with letters of one case is no fragment of a base64 key, so a weaker part around it gives way.
    """
    backwards = Window.partitionBy("identity", "place").orderBy(F.desc("start"), "end")
    one_case = [
        name
        for name, alphabet in ENCODINGS.items()
        if alphabet.islower() or alphabet.isupper()
    ]
    key = F.when(
        F.col("is_secret") & F.col("encoding").isin(one_case),
        F.struct("end", "p_value"),
    )
    so_far = Window.partitionBy("identity", "place", "is_secret").orderBy(
        "start", "end"
    )
    reach = F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    return (
        judged.withColumn("start", F.expr("end - length"))
        .withColumn("next_key", F.last(key, ignorenulls=True).over(backwards))
        .filter(
            "(is_part AND next_key.end <= end AND next_key.p_value < p_value) IS NOT TRUE"
        )
        .withColumn("is_apart", F.col("start") >= reach)
        .withColumn("number", F.count_if("is_apart").over(so_far))
        .groupBy("identity", "place", "is_secret", "number", "kind", "copies")
        .agg(
            F.expr("min(start) AS start"),
            F.expr("max(end) AS end"),
            *(
                F.expr(f"max_by({name}, (length, -start)) AS {name}")
                for name in ("encoding", "p_value")
            ),
        )
    )


def _infer_encoding() -> Column:
    """The first encoding that holds ``token``, with the chances that two and three random symbols share a class."""

    def option(name: str, alphabet: str) -> Column:
        shares = [
            len(set(alphabet) & set(members)) / len(alphabet)
            for members in CHARACTER_CLASSES
        ]
        facts = {
            "encoding": name,
            "alphabet": alphabet,
            "two_alike": sum(share**2 for share in shares),
            "three_alike": sum(share**3 for share in shares),
        }
        fits = F.btrim("token", F.lit(alphabet)) == ""
        return F.when(
            fits, F.struct(*(F.lit(value).alias(key) for key, value in facts.items()))
        )

    return F.coalesce(*(option(*encoding) for encoding in ENCODINGS.items()))


def _with_randomness_tests(
    matches: DataFrame, battery: RandomnessTestConfig
) -> DataFrame:
    """Add ``encoding``, ``passes`` and ``p_value``, which are null where ``token`` is in no encoding."""
    encoded = matches.select("*", F.inline(F.array(_infer_encoding()))).select(
        "*",
        evaluate_once(
            n="double(length(token))",
            k="double(length(alphabet))",
            values="transform(split(token, ''), symbol -> instr(alphabet, symbol) - (length(alphabet) + 1) / 2)",
            counts="transform(split(alphabet, ''), one -> octet_length(token) - octet_length(replace(token, one)))",
            runs=F.regexp_count("token", F.lit("[0-9]+|[A-Z]+|[a-z]+|[+/_-]+")),
        ),
    )
    n, k, two_alike, three_alike = map(F.col, ("n", "k", "two_alike", "three_alike"))

    # Each test gives a standard score; that of chi-squared by the cube root of Wilson and Hilferty.
    chi_squared = (
        k / n * F.expr("aggregate(counts, 0D, (total, count) -> total + pow(count, 2))")
        - n
    )
    spread = 2 / (9 * (k - 1))
    uniformity = (F.cbrt(chi_squared / (k - 1)) - 1 + spread) / F.sqrt(spread)
    runs_variance = (n - 1) * two_alike * (1 - two_alike) + 2 * (n - 2) * (
        three_alike - two_alike**2
    )
    runs = (F.col("runs") - 1 - (n - 1) * (1 - two_alike)) / F.sqrt(runs_variance)
    products = (
        "transform(values, (value, i) -> value * coalesce(get(values, i + 1), 0))"
    )
    serial = F.expr(f"aggregate({products}, 0D, (total, one) -> total + one)") / (
        (k**2 - 1) / 12 * F.sqrt(n - 1)
    )

    scored = encoded.select(
        *matches.columns,
        "encoding",
        evaluate_once(departure=uniformity**2 + runs**2 + serial**2),
    )
    p_value = _normal_cdf(F.sqrt("departure") - battery.structure * F.sqrt("length"))
    return scored.withColumns(
        {"passes": F.col("departure") <= _MAX_DEVIATION, "p_value": p_value}
    )


def _normal_cdf(z: Column) -> Column:
    """The logistic approximation of Bowling and others (2009), right to within 0.00015."""
    return 1 / (1 + F.exp(-0.07056 * z**3 - 1.5976 * z))
