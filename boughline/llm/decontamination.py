"""Find benchmark items inside documents by SimHash over item-sized windows, in built-in functions alone.

Words are runs of letters and digits, compared without case. A shingle weighs less the more items have
it, so that shared instructions count little. One that no item has casts no vote in a fingerprint, but
weighs fully against the similarity, as does the part of a window that overhangs the text.

1. A window of each item size starts at every shingle that the benchmark knows. Those with too few known
   shingles to reach the least similarity to any item are skipped, which loses nothing.
2. The window's SimHash is looked up in a multi-index of the items' fingerprints, which returns all
   items of that size within the Hamming radius.
3. The weighted Jaccard similarity of the two bags of shingles decides. One sweep along a passage gives
   it for all windows that are paired with an item, so no window is ever expanded into a bag of its own.

A passage that stands in many documents goes through these steps once. An item shorter than a shingle
needs none of them: it is looked up among the documents' windows of just its number of words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boughline.llm.expressions import accumulate, evaluate_once
from boughline.llm.hamming import BITS, MultiIndex
from boughline.llm.rows import select_identity_and_text, join_narrow, drop_by_identity
from boughline.operators.relational import skew_safe_join
from boughline.scratch import materialize

WORD = r"[\p{L}\p{M}\p{N}]+"
FULL_WEIGHT = 8
SHINGLES_PER_CHUNK = 1024


@dataclass(frozen=True)
class LeakRule:
    """When a window counts as an item.

    The default radius holds 99.7% of the windows whose edits leave just the least similarity, and all
    unedited ones. The number of Hamming ``blocks`` affects cost alone.
    """

    shingle_words: int = 5
    least_similarity: float = 0.8
    radius: int = 14
    blocks: int = 5


DEFAULT_RULE = LeakRule()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row for each document and each item of ``benchmark`` (``item_id``, ``text``) that it holds.

    The columns are ``identity``, ``doc_id``, ``item_id``, and the ``start_word``, ``distance`` and
    ``similarity`` of the most similar window, the first on a tie. Repeated rows on either side count
    once, and a null id is an id like any other. Null texts and texts without words match nothing, an
    item shorter than a shingle matches wherever its words stand in a row, a very long one is compared
    whole, and an empty table on either side gives no rows.
    """
    named = benchmark.filter(F.col("text").rlike(WORD)).select(
        "item_id", F.xxhash64("text").alias("item"), "text"
    )
    item_texts = named.select("item", "text", F.size(_tokenize_text()).alias("length"))
    is_short = F.col("length") < rule.shingle_words
    bags = materialize(
        _build_weighted_bags(item_texts.filter(~is_short).distinct(), rule)
    )
    items = materialize(_fingerprint_items(bags))
    # There are fewer distinct sizes than the longest item has words.
    sizes = sorted(items.agg(F.collect_set("size")).first()[0]) or [1]

    vocabulary = materialize(bags.selectExpr("shingle AS known", "weight").distinct())
    hits = join_narrow(
        _extract_shingles(select_identity_and_text(docs), "identity", rule),
        F.col("shingle"),
        vocabulary,
        "inner",
    )
    stretches = materialize(_chunk_hits(hits, sizes, rule))
    patterns = materialize(
        stretches.select("pattern", "starts", "hits").dropDuplicates(["pattern"])
    )

    candidates = materialize(
        _join_within_radius(_fingerprint_windows(patterns, sizes, rule), items, rule)
    )
    verified = _with_similarity(candidates, patterns, bags).filter(
        F.col("similarity") >= rule.least_similarity
    )
    placed = skew_safe_join(
        stretches.select("identity", "origin", "pattern"),
        _select_best_window(verified, "pattern"),
        "pattern",
    )
    leaks = _select_best_window(
        placed.withColumn("start_word", F.expr("origin + start_word")), "identity"
    )
    if lengths := sorted(
        item_texts.filter(is_short).agg(F.collect_set("length")).first()[0]
    ):
        leaks = leaks.unionByName(
            _find_short_item_leaks(
                select_identity_and_text(docs), item_texts.filter(is_short), lengths
            )
        )
    return skew_safe_join(
        leaks, named.select("item", "item_id").distinct(), "item"
    ).select(
        "identity", "identity.doc_id", "item_id", "start_word", "distance", "similarity"
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_RULE
) -> DataFrame:
    """Keep the rows, with all their columns, in which :func:`find_leaks` finds no item."""
    return drop_by_identity(docs, find_leaks(docs, benchmark, rule))


def _tokenize_text() -> Column:
    return F.regexp_extract_all(F.upper("text"), F.lit(WORD), 0)


def _find_short_item_leaks(
    texts: DataFrame, item_texts: DataFrame, lengths: list[int]
) -> DataFrame:
    """Find where each item first stands word for word in each text. The items have these ``lengths`` in words."""
    phrases = materialize(
        item_texts.select(
            F.xxhash64(_tokenize_text()).alias("phrase"), "item"
        ).distinct()
    )
    windows = (
        texts.select(evaluate_once(identity="identity", words=_tokenize_text()))
        .select("*", F.explode(F.lit(lengths)).alias("length"))
        .filter("length <= size(words)")
        .selectExpr("*", "explode(sequence(0, size(words) - length)) AS at")
        .selectExpr(
            "identity", "at", "xxhash64(slice(words, at + 1, length)) AS phrase"
        )
    )
    hits = join_narrow(
        windows,
        F.col("phrase"),
        materialize(phrases.selectExpr("phrase AS known").distinct()),
        "inner",
    )
    first = hits.groupBy("identity", "phrase").agg(F.min("at").alias("start_word"))
    return (
        skew_safe_join(first, phrases, "phrase")
        .drop("phrase")
        .selectExpr("*", "0 AS distance", "1D AS similarity")
    )


def _extract_shingles(texts: DataFrame, key: str, rule: LeakRule) -> DataFrame:
    """Return ``key``, the word position ``at`` and the hash of each ``shingle``."""
    words = texts.select(evaluate_once(**{key: key}, words=_tokenize_text()))
    places = words.selectExpr(
        "*",
        f"explode(sequence(0, greatest(size(words) - {rule.shingle_words}, 0))) AS at",
    )
    shingle = F.xxhash64(
        *(F.get("words", F.col("at") + shift) for shift in range(rule.shingle_words))
    )
    return places.select(key, "at", shingle.alias("shingle"))


def _build_weighted_bags(item_texts: DataFrame, rule: LeakRule) -> DataFrame:
    counts = (
        _extract_shingles(item_texts, "item", rule)
        .groupBy("item", "shingle")
        .agg(F.count("*").alias("in_item"))
    )
    weights = counts.groupBy("shingle").agg(
        F.ceil(FULL_WEIGHT / (1 + F.ln(F.count("*")))).alias("weight")
    )
    return skew_safe_join(counts, weights, "shingle")


def _zero_votes() -> Column:
    return F.array_repeat(F.lit(0).cast("long"), BITS)


def _add_votes(tally: Column, hit: Column) -> Column:
    return F.transform(
        tally,
        lambda votes, bit: votes + hit.weight * (2 * F.getbit(hit.shingle, bit) - 1),
    )


def _fingerprint(before: Column, after: Column) -> Column:
    """The SimHash of the shingles that were counted between two tallies."""
    bits = F.zip_with(
        before, after, lambda earlier, later: (later > earlier).cast("long")
    )
    return F.aggregate(
        F.reverse(bits),
        F.lit(0).cast("long"),
        lambda high, bit: F.shiftleft(high, 1).bitwiseOR(bit),
    )


def _fingerprint_items(bags: DataFrame) -> DataFrame:
    weight = F.col("weight") * F.col("in_item")
    tally = F.aggregate(
        F.collect_list(F.struct("shingle", weight.alias("weight"))),
        _zero_votes(),
        _add_votes,
    )
    return bags.groupBy("item").agg(
        F.sum("in_item").cast("int").alias("size"),
        F.sum(weight).alias("item_weight"),
        _fingerprint(_zero_votes(), tally).alias("item_fingerprint"),
    )


def _chunk_hits(hits: DataFrame, sizes: list[int], rule: LeakRule) -> DataFrame:
    """Gather the known shingles by bounded stretches of their text, each with the overlap that its windows need.

    The first ``starts`` of a stretch's ``hits`` begin windows. Their positions count from ``origin``,
    so that a passage has the same ``pattern`` wherever it stands.
    """
    length = max(SHINGLES_PER_CHUNK, sizes[-1])
    reached_from = (
        f"sequence(greatest(at - {sizes[-1] - 1}, 0) div {length}, at div {length})"
    )
    return (
        hits.selectExpr("*", f"explode({reached_from}) AS stretch")
        .groupBy("identity", "stretch")
        .agg(
            F.expr("sort_array(collect_set(struct(at, shingle, weight))) AS found"),
            F.min("at").alias("origin"),
        )
        .filter(F.size("found") / sizes[0] >= rule.least_similarity)
        .filter(f"origin div {length} = stretch")
        .selectExpr(
            "identity",
            "origin",
            f"size(filter(found, hit -> hit.at div {length} = stretch)) AS starts",
            "transform(found, hit -> struct(hit.at - origin AS at, hit.shingle AS shingle, hit.weight AS weight)) hits",
        )
        .withColumn(
            "pattern", F.expr("unhex(sha2(to_json(struct(starts, hits)), 256))")
        )
    )


def _fingerprint_windows(
    patterns: DataFrame, sizes: list[int], rule: LeakRule
) -> DataFrame:
    """Fingerprint the windows, each as the difference of the running tallies around its ``hits[low:high]``."""
    tallies = accumulate(F.col("hits"), _zero_votes(), _add_votes)
    hits_up_to = "flatten(transform(hits, (hit, i) -> array_repeat(i + 1, coalesce(get(hits, i + 1).at - hit.at, 1))))"
    return (
        patterns.select(
            "pattern",
            evaluate_once(
                tallies=tallies,
                hits_up_to=hits_up_to,
                places="slice(hits.at, 1, starts)",
            ),
        )
        .selectExpr(
            "pattern",
            "tallies",
            "hits_up_to",
            "posexplode(places) AS (low, start_word)",
        )
        .selectExpr("*", f"explode(array({', '.join(map(str, sizes))})) AS size")
        .withColumn(
            "high",
            F.expr(
                "element_at(hits_up_to, least(start_word + size, size(hits_up_to)))"
            ),
        )
        .filter(F.expr("(high - low) / size") >= rule.least_similarity)
        .select(
            "pattern",
            "start_word",
            "size",
            evaluate_once(before="tallies[low]", after="tallies[high]"),
        )
        .select(
            "*",
            evaluate_once(fingerprint=_fingerprint(F.col("before"), F.col("after"))),
        )
        .drop("before", "after")
    )


def _join_within_radius(
    windows: DataFrame, items: DataFrame, rule: LeakRule
) -> DataFrame:
    """Pair windows with the items of their size within the radius. The items are filed under their whole balls."""
    index = MultiIndex(rule.radius, rule.blocks)
    table = (
        items.select("*", F.explode(index.keys("item_fingerprint")).alias("own_key"))
        .select("*", F.explode(index.flips("own_key")).alias("flip"))
        .selectExpr(*items.columns, "own_key ^ flip AS key")
    )
    probes = windows.select("*", F.explode(index.keys("fingerprint")).alias("key"))
    return (
        skew_safe_join(probes, table, ["size", "key"])
        .withColumn("distance", F.expr("bit_count(fingerprint ^ item_fingerprint)"))
        .filter(F.col("distance") <= rule.radius)
        .select("pattern", "start_word", "size", "item", "item_weight", "distance")
        .distinct()
    )


def _with_similarity(
    candidates: DataFrame, patterns: DataFrame, bags: DataFrame
) -> DataFrame:
    """Slide each item along its patterns, which are of bounded length, and read off the sums at every candidate."""
    steps = _compute_weight_deltas(
        candidates.select("pattern", "item", "size").distinct(), patterns, bags
    )
    so_far = Window.partitionBy("pattern", "item").orderBy("start_word")
    shared = F.sum("shared_step").over(so_far)
    window_weight = FULL_WEIGHT * F.col("size") + F.sum("window_step").over(so_far)
    return (
        candidates.unionByName(steps, allowMissingColumns=True)
        .withColumn(
            "similarity", shared / (window_weight + F.col("item_weight") - shared)
        )
        .filter("distance IS NOT NULL")
    )


def _compute_weight_deltas(
    pairs: DataFrame, patterns: DataFrame, bags: DataFrame
) -> DataFrame:
    """Tell at which ``start_word`` a hit changes the window's weight, and the part of it shared with the item.

    A hit takes the place of an unknown shingle while it is in the window. It is shared once the window
    holds fewer earlier hits of the same shingle than the item has.
    """
    occurrences = (
        skew_safe_join(pairs, patterns, "pattern")
        .select(*pairs.columns, F.inline("hits"))
        .groupBy(*pairs.columns, "shingle", "weight")
        .agg(F.sort_array(F.collect_list("at")).alias("places"))
    )
    shared_from = "greatest(at - size, get(places, int(nth - in_item))) + 1"
    steps = (
        f"at - size + 1, weight - {FULL_WEIGHT}, 0L",
        "shared_from, 0L, shared",
        f"at + 1, {FULL_WEIGHT} - weight, -shared",
    )
    return (
        skew_safe_join(occurrences, bags.drop("weight"), ["item", "shingle"], "left")
        .withColumn("shared", F.expr("if(in_item IS NULL, 0, weight)"))
        .selectExpr(
            "*",
            f"inline(transform(places, (at, nth) -> struct(at, {shared_from} AS shared_from)))",
        )
        .selectExpr(
            "pattern",
            "item",
            f"stack(3, {', '.join(steps)}) AS (start_word, window_step, shared_step)",
        )
    )


def _select_best_window(matches: DataFrame, owner: str) -> DataFrame:
    best = F.expr(
        "min_by(struct(start_word, distance, similarity), struct(-similarity, start_word)) AS best"
    )
    return matches.groupBy(owner, "item").agg(best).select(owner, "item", "best.*")
