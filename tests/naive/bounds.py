"""Bounds checks that compare approximate, ML and time-dependent query results against exact values."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, combinations
from math import isclose, isfinite, log, log1p
from statistics import fmean, pstdev

from tests.naive import clicks, stored
from tests.naive.tables import EPOCH, floor_time, group_by, get_string_field


def _assert_close_counts(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - exact), exact) for key, exact in exact_counts.items()
    ]
    assert all(
        bool(estimates[key]) == bool(exact) for key, exact in exact_counts.items()
    )
    assert all(error <= max(0.1 * exact, 4) for error, exact in errors)
    assert sum(error > max(0.05 * exact, 2) for error, exact in errors) <= 0.01 * len(
        errors
    )


def approx_subtree_products(t, rows):
    exact_counts = {
        (node, len(t.paths[node]) - 1): count
        for node, _, count, *_ in stored.node_product_rollup(t)
    }
    assert len(rows) == len(exact_counts)
    _assert_close_counts(
        {(node, depth): count for node, depth, count in rows}, exact_counts
    )


def approx_users_rollup(t, rows):
    assert len({row[:3] for row in rows}) == len(rows)
    for grain, seconds in (("minute", 60), ("hour", 3600), ("all", None)):
        users = defaultdict(set)
        for click in t.us_clicks:
            users[seconds and floor_time(click.logged_at, seconds), click.site].add(
                click.user
            )
        estimates = {row[1:3]: row[3] for row in rows if row[0] == grain}
        _assert_close_counts(
            estimates, {key: len(user_ids) for key, user_ids in users.items()}
        )


def approx_time_quantiles(t, rows):
    by_site = group_by(t.us_clicks, lambda click: click.site)
    assert sorted(row[:2] for row in rows) == sorted(
        (site, len(site_clicks)) for site, site_clicks in by_site.items()
    )
    for site, count, *estimates in rows:
        times = [click.time for click in by_site[site]]
        assert estimates == sorted(estimates) and set(estimates) <= set(times)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (
                sum(time < estimate for time in times) <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(time <= estimate for time in times)
                >= (quantile - 0.005) * count - 1
            )


def approx_heavy_ips(t, rows):
    counts = Counter(click.ip for click in t.clicks if click.ip)
    total = counts.total()
    reported = {row[0] for row in rows}
    assert len(reported) == len(rows)
    assert {ip for ip, count in counts.items() if count >= 0.002 * total} <= reported
    for ip, estimate, reported_total in rows:
        assert reported_total == total and counts[ip] >= 0.001 * total >= abs(
            estimate - counts[ip]
        )


def approx_similar_sites(t, rows):
    audiences = {
        site: {c.user for c in group} - {""}
        for site, group in group_by(t.clicks, lambda c: c.site).items()
    }
    sites = sorted(site for site, users in audiences.items() if len(users) >= 5)
    overlaps = {
        (a, b): len(audiences[a] & audiences[b]) for a, b in combinations(sites, 2)
    }
    jaccard = {
        (a, b): count / (len(audiences[a]) + len(audiences[b]) - count)
        for (a, b), count in overlaps.items()
    }
    reported = {row[:2] for row in rows}
    assert len(reported) == len(rows)
    assert {
        pair for pair, similarity in jaccard.items() if similarity >= 0.3
    } <= reported
    for a, b, users_a, users_b, estimate in rows:
        assert (users_a, users_b) == (len(audiences[a]), len(audiences[b]))
        assert jaccard[a, b] >= 0.1 and abs(estimate - jaccard[a, b]) <= 0.15


def stream_tumbling_count(t, rows):
    totals = Counter()
    for window, site, count in rows:
        assert window == floor_time(window, 10) and count > 0
        totals[site] += count
    assert totals == Counter(click.site for click in t.us_clicks)


def stream_counts_late_cutoff(t, rows):
    max_times = dict(
        zip(
            (n.line_id for n in t.lines),
            accumulate((n.logged_at for n in t.lines), max),
            strict=True,
        )
    )
    on_time_clicks = (
        c
        for c in t.us_clicks
        if max_times[c.line_id] - c.logged_at <= timedelta(seconds=120)
    )
    lower_bounds = Counter(
        (floor_time(click.logged_at, 10), click.site) for click in on_time_clicks
    )
    upper_bounds = Counter({row[:2]: row[2] for row in clicks.clicks_per_site(t)})
    actual_counts = Counter({row[:2]: row[2] for row in rows if row[2] > 0})
    assert (
        len(actual_counts) == len(rows)
        and lower_bounds <= actual_counts <= upper_bounds
    )


def _epoch_seconds(time):
    return (time - EPOCH) // timedelta(seconds=1)


def _assert_functional_dependency(inputs, outputs):
    assert len(set(zip(inputs, outputs, strict=True))) == len(set(inputs))


def learn_product_root(t, rows):
    products = t.stored_products
    labels = {
        key: next((t.paths[node][0] for node in t.placements(p)), None)
        for key, p in products.items()
    }
    labeled = {key: label for key, label in labels.items() if label is not None}
    training = {
        key: label
        for key, label in labeled.items()
        if _epoch_seconds(products[key].written_at) % 5
    }
    assert Counter(row[:2] for row in rows) == Counter(
        item for item in labels.items() if item[0] not in training
    )
    assert {row[2] for row in rows} <= (set(training.values()) or {None})
    _assert_functional_dependency(
        [get_string_field(products[row[0]].payload, "name") or "" for row in rows],
        [row[2] for row in rows],
    )
    held_out = [row for row in rows if row[1] is not None]
    if len(held_out) >= 200:
        majority_class = Counter(training.values()).most_common(1)[0][0]
        assert sum(row[1] != row[2] for row in held_out) <= 0.3 * sum(
            row[1] != majority_class for row in held_out
        )


def learn_orphan_parents(t, rows):
    orphans = [
        (node, parent)
        for node, parent in t.parents.items()
        if parent is not None and parent not in t.parents
    ]
    assert sorted(row[:2] for row in rows) == sorted(orphans)
    for _, _, parent, root, confidence in rows:
        assert (parent, root, confidence) == (None, None, None) or (
            t.paths[parent][0] == root and 0 <= confidence <= 1
        )


def learn_time_spent(t, rows):
    examples = {click.line_id: click for click in t.clicks if click.time >= 0}
    held_out = {
        key
        for key, click in examples.items()
        if _epoch_seconds(click.logged_at) % 7 == 0
    }
    assert sorted(row[0] for row in rows) == sorted(held_out)
    assert all(
        isclose(actual, log1p(examples[key].time)) and isfinite(predicted)
        for key, actual, predicted in rows
    )
    features = [
        (examples[key].site, examples[key].network, examples[key].country)
        for key, *_ in rows
    ]
    _assert_functional_dependency(features, [row[2] for row in rows])
    if len(rows) >= 200:
        mean = fmean(
            log1p(click.time) for key, click in examples.items() if key not in held_out
        )
        assert sum(abs(row[1] - row[2]) for row in rows) <= 0.9 * sum(
            abs(row[1] - mean) for row in rows
        )


def learn_user_segments(t, rows):
    users = group_by(
        (click for click in t.clicks if click.user), lambda click: click.user
    )
    assert sorted(row[:3] for row in rows) == sorted(
        (u, len(c), len({x.site for x in c})) for u, c in users.items()
    )
    assert all(
        isclose(row[3], fmean(log1p(max(click.time, 0)) for click in users[row[0]]))
        for row in rows
    )
    assert {row[4] for row in rows} <= set(range(5))
    points = [(log(row[1]), log(row[2]), row[3]) for row in rows]
    segments = [row[4] for row in rows]
    _assert_functional_dependency(points, segments)
    if len(set(points)) >= 100:
        clusters = group_by(range(len(rows)), segments.__getitem__).values()
        unexplained_variance = [
            sum(len(c) * pstdev(feature[i] for i in c) ** 2 for c in clusters)
            / len(rows)
            / pstdev(feature) ** 2
            for feature in zip(*points, strict=True)
        ]
        assert len(clusters) == 5 and fmean(unexplained_variance) <= 0.45


def learn_site_recommendations(t, rows):
    users = group_by(
        (click for click in t.clicks if click.user), lambda click: click.user
    )
    visited = {
        user: list(dict.fromkeys(click.site for click in user_clicks))
        for user, user_clicks in users.items()
    }
    held_out = {user: sites.pop() for user, sites in visited.items() if len(sites) > 2}
    popularity = Counter(site for sites in visited.values() for site in sites)
    ranking = sorted(popularity, key=lambda site: (-popularity[site], site))
    user_recs = group_by(rows, lambda row: row[0])
    hits = 0
    baseline_hits = 0
    assert user_recs.keys() <= visited.keys()
    for user, sites in visited.items():
        candidates = [site for site in ranking if site not in sites]
        recommended = {row[2] for row in user_recs[user]}
        assert sorted(row[1] for row in user_recs[user]) == list(
            range(1, len(recommended) + 1)
        )
        assert len(recommended) == min(5, len(candidates)) and recommended <= set(
            candidates
        )
        assert all(row[3] == held_out.get(user) for row in user_recs[user])
        hits += held_out.get(user) in recommended
        baseline_hits += held_out.get(user) in candidates[:5]
    if len(held_out) >= 500:
        assert hits >= 2 * baseline_hits
