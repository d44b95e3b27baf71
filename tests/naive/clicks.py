"""Reference implementations of the click log queries."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, pairwise, product
from statistics import fmean, linear_regression

from tests.naive.tables import floor_time, group_by


def click_parse(t):
    return [(click.line_id, click.logged_at, *click.fields) for click in t.clicks]


def stream_click_dedup(t):
    return set(click_parse(t))


def click_filter(t):
    return [(c.line_id, c.logged_at, *c.fields) for c in t.us_clicks]


def text_sink(t):
    return [(f"({','.join(map(str, click.fields))})",) for click in t.us_clicks]


def click_quarantine(t):
    invalid = Counter(
        (line.line_id, line.log_name, line.raw_line, line.reason)
        for line in t.lines
        if line.reason
    )
    return [(*line, count) for line, count in invalid.items()]


def click_lateness_profile(t):
    lines = list({line.line_id: line for line in t.lines}.values())
    lateness = defaultdict(list)
    for line, max_event_time in zip(
        lines, accumulate((line.logged_at for line in lines), max), strict=True
    ):
        lateness[line.log_name].append(
            (max_event_time - line.logged_at) // timedelta(microseconds=1)
        )
    for log, lags in lateness.items():
        yield log, len(lags), *(
            sum(lag > limit * 10**6 for lag in lags) for limit in (10, 120, 600)
        ), max(lags)


def _group_by_window_and_site(t):
    return group_by(
        t.us_clicks, lambda click: (floor_time(click.logged_at, 10), click.site)
    ).items()


def _total_time(clicks):
    return sum(click.time for click in clicks)


def _count_distinct_users(clicks):
    return len({click.user for click in clicks})


def clicks_per_site(t):
    return [(*key, len(clicks)) for key, clicks in _group_by_window_and_site(t)]


click_count_stream_job = clicks_per_site


def click_count_job(t):
    return [
        (window, site, count, f"({site},{count})")
        for window, site, count in clicks_per_site(t)
    ]


def top_site(t):
    return [
        min(rows, key=lambda r: (-r[2], r[1]))
        for rows in group_by(clicks_per_site(t), lambda r: r[0]).values()
    ]


def bottom_site(t):
    return [
        min(rows, key=lambda r: (r[2], r[1]))
        for rows in group_by(clicks_per_site(t), lambda r: r[0]).values()
    ]


def users_per_site(t):
    return [
        (*key, _count_distinct_users(clicks))
        for key, clicks in _group_by_window_and_site(t)
    ]


def avg_time_per_site(t):
    return [
        (*key, len(clicks), _total_time(clicks), _total_time(clicks) / len(clicks))
        for key, clicks in _group_by_window_and_site(t)
    ]


def stream_click_reports(t):
    top = {row[:2] for row in top_site(t)}
    bottom = {row[:2] for row in bottom_site(t)}
    for key, clicks in _group_by_window_and_site(t):
        yield *key, len(clicks), _count_distinct_users(clicks), _total_time(
            clicks
        ) / len(clicks), key in top, key in bottom


def stream_sliding_counts(t):
    offsets = [timedelta(seconds=seconds) for seconds in range(0, 60, 10)]
    window_keys = (
        (floor_time(click.logged_at, 10) - offset, click.site)
        for click in t.us_clicks
        for offset in offsets
    )
    return [(*key, count) for key, count in Counter(window_keys).items()]


def site_traffic_spikes(t):
    counts = {(window, site): count for window, site, count in clicks_per_site(t)}
    for (window, site), count in counts.items():
        trailing_count = sum(
            counts.get((window - timedelta(seconds=10 * lag), site), 0)
            for lag in range(1, 31)
        )
        if count >= 5 and 30 * count > 4 * trailing_count:
            yield window, site, count, trailing_count


def click_counts_merge(t):
    for key, clicks in group_by(
        t.clicks, lambda c: (floor_time(c.logged_at, 60), c.country, c.site)
    ).items():
        yield *key, len(clicks), _total_time(clicks), clicks[-1].logged_at


def click_traffic_totals(t):
    groups = defaultdict(list)
    for click in t.clicks:
        for key in product(
            (click.country, None), (click.network, None), (click.site, None)
        ):
            groups[key].append(click)
    return [
        (*key, len(clicks), _count_distinct_users(clicks), _total_time(clicks))
        for key, clicks in groups.items()
    ]


def country_top_sites(t):
    for key, clicks in group_by(
        t.clicks, lambda click: (floor_time(click.logged_at, 3600), click.country)
    ).items():
        ranked = sorted(
            Counter(click.site for click in clicks).items(),
            key=lambda item: (-item[1], item[0]),
        )
        yield from (
            (*key, rank, site, n, n / len(clicks))
            for rank, (site, n) in enumerate(ranked[:5], 1)
        )


def _sessionize(clicks, key, gap_seconds):
    sessions = []
    for group in group_by((click for click in clicks if click.user), key).values():
        sessions.append([group[0]])
        for previous, click in pairwise(group):
            if click.logged_at - previous.logged_at > timedelta(seconds=gap_seconds):
                sessions.append([])
            sessions[-1].append(click)
    return sessions


def user_sessions(t):
    for session in _sessionize(t.clicks, lambda click: click.user, 300):
        first = session[0]
        last = session[-1]
        sites = {click.site for click in session}
        yield first.user, first.logged_at, last.logged_at, first.site, last.site, len(
            session
        ), len(sites), _total_time(session)


def stream_site_visits(t):
    sessions = _sessionize(t.us_clicks, lambda click: (click.user, click.site), 60)
    return [
        (s[0].user, s[0].site, s[0].logged_at, s[-1].logged_at, len(s), _total_time(s))
        for s in sessions
    ]


def site_transitions(t):
    edge_users, exits = defaultdict(list), Counter()
    for user, clicks in group_by(t.clicks, lambda click: click.user).items():
        for src, dst in pairwise(click.site for click in clicks):
            if user and src != dst:
                edge_users[src, dst].append(user)
                exits[src] += 1
    return [
        (src, dst, len(users), len(set(users)), len(users) / exits[src])
        for (src, dst), users in edge_users.items()
    ]


def site_rank(t):
    sites = {click.site for click in t.clicks}
    edges = site_transitions(t)
    dangling_sites = sites - {edge[0] for edge in edges}
    scores = {site: 1 / len(sites) for site in sites}
    for _ in range(20):
        dangling_mass = sum(scores[site] for site in dangling_sites)
        next_scores = {
            site: (0.15 + 0.85 * dangling_mass) / len(sites) for site in sites
        }
        for src, dst, *_counts, weight in edges:
            next_scores[dst] += 0.85 * scores[src] * weight
        scores = next_scores
    return scores.items()


def user_ip_clusters(t):
    ips_by_user = defaultdict(set)
    users_by_ip = defaultdict(set)
    for click in t.clicks:
        if click.user:
            ips_by_user[click.user] |= {click.ip} - {""}
            users_by_ip[click.ip].add(click.user)
    while ips_by_user:
        component_users, component_ips, frontier = (
            set(),
            set(),
            {next(iter(ips_by_user))},
        )
        while frontier:
            component_users |= frontier
            frontier_ips = set().union(*(ips_by_user.pop(user) for user in frontier))
            frontier = (
                set().union(*(users_by_ip[ip] for ip in frontier_ips)) - component_users
            )
            component_ips |= frontier_ips
        cluster = min(component_users), len(component_users), len(component_ips)
        yield from ((user, *cluster) for user in component_users)


def learn_traffic_forecast(t):
    def get_minute_index(click):
        return (
            click.logged_at - floor_time(t.us_clicks[0].logged_at, 60)
        ) // timedelta(minutes=1)

    for site, clicks in group_by(t.us_clicks, lambda click: click.site).items():
        counts = Counter(map(get_minute_index, clicks))
        series = [
            counts[minute] for minute in range(get_minute_index(t.us_clicks[-1]) + 1)
        ]
        if len(set(series[:-1])) > 1:
            slope, intercept = linear_regression(series[:-1], series[1:])
        else:
            slope = 0.0
            intercept = fmean(series[1:] or series)
        yield site, slope, intercept, series[-1], intercept + slope * series[-1]
