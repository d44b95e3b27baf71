"""Find websites with similar audiences without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boughline.functions.evaluation import with_column_evaluated_once
from boughline.operators.pairs import candidate_pairs
from boughline.operators.relational import skew_safe_join
from boughline.scratch import materialize

_HASH_RANGE = float(2**63)
# Users seen on more websites than this generate candidate pairs only where a match could otherwise be missed.
_FREQUENT_USER_THRESHOLD = 64


def find_similar_sites(
    clicks: DataFrame,
    threshold: float = 0.3,
    min_users: int = 5,
    sketch_size: int = 512,
) -> DataFrame:
    """Return the pairs of websites whose audiences have a Jaccard similarity of about ``threshold`` or more.

    Each audience is sampled by user hash at a rate that keeps about ``sketch_size`` users, so smaller
    audiences stay exact. Candidates come from a prefix filter: with users sorted by ascending website
    count, two similar audiences share a user outside their trailing ``threshold`` fraction. This stops
    crawlers and monitors, which are in every audience, from generating every possible pair.
    Candidates whose estimated similarity is at least two thirds of the threshold are returned.
    """
    sketches = materialize(_sketch_audiences(clicks, min_users, sketch_size))
    pairs = _candidates(sketches, threshold)
    for side in "ab":
        pairs = skew_safe_join(
            pairs,
            sketches.toDF(*(f"{name}_{side}" for name in sketches.columns)),
            f"site_{side}",
        )

    # Both sketches are complete for hashes below the lower of the two sampling rates.
    union_sql = f"filter(array_union(hashes_a, hashes_b), hash -> hash / {_HASH_RANGE} <= least(rate_a, rate_b))"
    similarity = F.expr(
        f"size(array_intersect(hashes_a, hashes_b)) / size({union_sql})"
    )
    similar_pairs = with_column_evaluated_once(pairs, "similarity", similarity).filter(
        F.col("similarity") >= threshold * 2 / 3
    )
    return similar_pairs.select("site_a", "site_b", "users_a", "users_b", "similarity")


def _sketch_audiences(clicks: DataFrame, min_users: int, sketch_size: int) -> DataFrame:
    """Return each ``site`` with its exact ``users`` count, sampling ``rate`` and sampled ``hashes``, rarest first."""
    site_users = materialize(
        clicks.filter("user_id <> ''")
        .selectExpr("website AS site", "user_id")
        .distinct()
    )
    audience_sizes = (
        site_users.groupBy("site")
        .agg(F.expr("count(*) AS users"))
        .filter(F.col("users") >= min_users)
    )
    sampling_rates = audience_sizes.selectExpr(
        "*", f"least(1D, {sketch_size} / users) AS rate"
    )
    hashed = site_users.selectExpr(
        "site", "shiftrightunsigned(xxhash64(user_id), 1) AS hash"
    )
    sampled = skew_safe_join(hashed, sampling_rates, "site").filter(
        f"hash / {_HASH_RANGE} <= rate"
    )
    user_frequencies = hashed.groupBy("hash").agg(F.expr("count(*) AS sites"))
    return (
        skew_safe_join(sampled, user_frequencies, "hash")
        .groupBy("site", "users", "rate")
        .agg(
            F.expr("sort_array(collect_list((sites, hash))).hash AS hashes"),
            F.expr(f"count_if(sites <= {_FREQUENT_USER_THRESHOLD}) AS ordinary"),
        )
    )


def _candidates(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return ``site_a``, ``site_b`` pairs of comparable size that share enough users in their prefixes.

    Similar audiences share at least ``min_overlap`` times the sum of their sizes, so their first shared
    user is in both prefixes, and in an even shorter *head* of the smaller audience. Heads are extended
    to cover infrequent users, which generate few pairs and let the overlap count prune most candidates.
    """
    min_overlap = threshold / (1 + threshold)

    def prefix_length_sql(fraction: float) -> str:
        return f"size(hashes) - ceil({fraction - 1e-9} * size(hashes)) + 1"

    with_prefix_lengths = sketches.selectExpr(
        "*",
        f"int({prefix_length_sql(threshold)}) AS prefix",
        f"greatest({prefix_length_sql(2 * min_overlap)}, least(ordinary, prefix)) AS head",
    )
    prefix_hashes = with_prefix_lengths.selectExpr(
        "posexplode(slice(hashes, 1, prefix)) AS (position, hash)",
        "head",
        "(site, users, rate, (size(hashes) - head) / rate AS uncounted) AS audience",
    )
    pairs = candidate_pairs(prefix_hashes, "hash", "audience", leads="position < head")
    size_filtered = pairs.filter(
        f"least(a.users, b.users) >= floor({threshold} * greatest(a.users, b.users))"
    )
    # Double the count to allow for sampling error.
    overlap_bound_sql = (
        "2 * count / least(a.rate, b.rate) + greatest(a.uncounted, b.uncounted)"
    )
    candidates = (
        size_filtered.groupBy("a", "b")
        .count()
        .filter(f"{overlap_bound_sql} >= {min_overlap} * (a.users + b.users)")
    )
    return candidates.selectExpr("a.site AS site_a", "b.site AS site_b")
