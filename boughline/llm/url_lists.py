"""Point-in-time URL filtering: evaluate each capture against the block and allow lists as of its fetch time.

A rule is a host, which also matches its subdomains, and an optional path, which also matches its subpaths.
Scheme, user, port, query and fragment are ignored. Hosts are case-insensitive; paths are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boughline.operators.ordered import last_before, with_running_aggregates
from boughline.operators.relational import skew_safe_join
from boughline.scratch import materialize, materialize_measuring

# List entry actions, in ascending precedence for entries with the same timestamp.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#\s]*)(?::[^/?#]*)?([^?#]*)"
_IP_HOST_PATTERN = r"^(?:[0-9.]+|\[.*)$"
_RULE_KEYS = ["list_name", "rule"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (``list_name``, ``rule``, ``action``, ``dated_at``, ``expires_at``) to disjoint intervals.

    A ``block`` or ``allow`` is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    ``valid_to`` is the earlier of its expiry and the next entry for the same list and rule, or null if
    neither exists. An undated entry has no lower bound and a null ``valid_from``. Ties on date go to the
    action that is last in ``ACTIONS``, then to the latest expiry, so duplicates have no effect. Entries
    without a host or a known action are ignored, and a null ``list_name`` is treated as a regular list.
    """
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    valid_entries = entries.filter(
        (precedence > 0) & (_extract_host("rule") != "")
    ).select(
        "list_name",
        _normalize_url("rule").alias("rule"),
        "action",
        F.col("dated_at").cast("timestamp").alias("valid_from"),
        F.col("expires_at").cast("timestamp"),
    )
    top_entry = F.max_by(
        F.struct("action", "expires_at"),
        F.struct(precedence, F.isnull("expires_at"), "expires_at"),
    )
    changes = valid_entries.groupBy(*_RULE_KEYS, "valid_from").agg(
        top_entry.alias("winner")
    )
    changes = changes.selectExpr(
        "*", "valid_from IS NULL AS is_undated", "-unix_micros(valid_from) AS age"
    )
    with_next_change = with_running_aggregates(
        materialize(changes),
        _RULE_KEYS,
        ["is_undated", "age"],
        next_at=last_before("valid_from"),
    )
    return (
        with_next_change.selectExpr(
            *_RULE_KEYS,
            "winner.action",
            "valid_from",
            "least(next_at, winner.expires_at) AS valid_to",
        )
        .filter("action <> 'remove'")
        .filter("(valid_from >= valid_to) IS NOT TRUE")
    )


def apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each capture's ``page_id``, ``url`` and ``fetched_at`` with a ``blocked`` flag and the reason.

    The reason is the matched interval's ``list_name``, ``rule``, ``action``, ``valid_from`` and
    ``valid_to``. Among the rules active at fetch time, the longest host wins, then the longest path,
    then block over allow, then the first list by name. A capture with no matching rule, no host or no
    fetch time is not blocked and has a null reason. Duplicate rows are preserved, other columns are
    ignored, and empty input produces an empty result.
    """
    intervals, max_depths = materialize_measuring(
        build_validity_intervals(entries),
        labels=F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))),
        segments=F.max(F.size(F.split("rule", "/"))),
    )
    normalized_captures = captures.select(
        "page_id",
        "url",
        F.col("fetched_at").cast("timestamp"),
        _normalize_url("url").alias("address"),
    )
    fetches = normalized_captures.select("address", "fetched_at").dropna().distinct()
    rules = _candidate_rules(max_depths["labels"] or 1, max_depths["segments"] or 1)
    candidates = skew_safe_join(
        fetches.withColumn("rule", F.explode(rules)),
        intervals.select(*_RULE_KEYS).distinct(),
        "rule",
    )

    reason = (
        "struct(list_name, rule, period.action, period.valid_from, period.valid_to)"
    )
    precedence = "struct(-length(substring_index(rule, '/', 1)), -length(rule), period.action <> 'block', list_name)"
    best_match = F.expr(f"min_by({reason}, {precedence}) AS why")
    decisions = (
        _join_active_intervals(candidates, intervals)
        .groupBy("address", "fetched_at")
        .agg(best_match)
    )
    return skew_safe_join(
        normalized_captures, decisions, ["address", "fetched_at"], "left"
    ).selectExpr(
        "page_id", "url", "fetched_at", "why.action <=> 'block' AS blocked", "why.*"
    )


def _extract_host(url_col: str) -> Column:
    return F.btrim(F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1)), F.lit("."))


def _normalize_url(url_col: str) -> Column:
    """Return the host and non-empty path segments, joined by slashes."""
    segments = F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url_col, _URL_PATTERN, 2)), "/"), ""
    )
    return F.array_join(F.array_prepend(segments, _extract_host(url_col)), "/")


def _candidate_rules(max_labels: int, max_segments: int) -> Column:
    """Return every rule that could match ``address``, up to the maximum host and path depth of the listed rules."""
    host = F.substring_index("address", "/", 1)
    parts = F.split("address", "/")
    labels = F.when(host.rlike(_IP_HOST_PATTERN), F.array(host)).otherwise(
        F.split(host, r"\.")
    )

    def build_domain_rules(label_count: Column) -> Column:
        domain = F.array_join(F.slice(labels, -label_count, label_count), ".")
        depths = F.sequence(F.lit(0), F.least(F.size(parts), F.lit(max_segments)) - 1)
        return F.transform(
            depths, lambda depth: F.concat_ws("/", domain, F.slice(parts, 2, depth))
        )

    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels))),
            build_domain_rules,
        )
    )


def _join_active_intervals(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate to the most recently started ``period``, keeping it only if still active.

    Both sides are unioned and ordered by time, so the cost scales with their combined size and a
    skewed rule is spread across tasks.
    """
    starts = intervals.selectExpr(
        *_RULE_KEYS,
        "valid_from AS fetched_at",
        "struct(action, valid_from, valid_to) AS begun",
    )
    # Interval starts have a null address, so they sort before candidates with the same timestamp.
    timeline = materialize(candidates.unionByName(starts, allowMissingColumns=True))
    matched = with_running_aggregates(
        timeline, _RULE_KEYS, ["fetched_at", "address"], period=last_before("begun")
    )
    return matched.filter(
        "address IS NOT NULL AND period IS NOT NULL AND (fetched_at >= period.valid_to) IS NOT TRUE"
    )
