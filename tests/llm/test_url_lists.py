"""Test point-in-time URL list matching against a replay of all entries for each capture. All URLs are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from boughline.llm.url_lists import ACTIONS, apply_url_lists, build_validity_intervals
from tests.naive.tables import group_by
from tests.support import assert_rows_equal, timestamp_at, make_df

ENTRY_SCHEMA = "list_name string, rule string, action string, dated_at timestamp, expires_at timestamp"
CAPTURE_SCHEMA = "page_id bigint, url string, fetched_at timestamp"


def run_url_lists(spark, captures, entries):
    conflicting_columns = {
        name: F.lit("extra") for name in ("address", "valid_from", "blocked")
    }
    input_dfs = make_df(spark, captures, CAPTURE_SCHEMA), make_df(
        spark, entries, ENTRY_SCHEMA
    )
    return apply_url_lists(*(df.withColumns(conflicting_columns) for df in input_dfs))


def test_builds_non_overlapping_validity_intervals(spark):
    entries = [
        ("a", "Site.Example.", "block", None, None),
        ("a", "site.example/", "remove", timestamp_at(1), None),
        *[
            ("a", "https://site.example", action, timestamp_at(2), timestamp_at(9))
            for action in ("remove", "block", "allow", "block")
        ],
        ("a", "site.example", "allow", timestamp_at(5), timestamp_at(7)),
        ("a", "site.example", "block", timestamp_at(8), timestamp_at(8)),
        (None, "site.example//Path/", "block", timestamp_at(3), None),
        ("a", None, "block", timestamp_at(0), None),
        ("a", "/path", "block", timestamp_at(0), None),
        ("a", "site.example", None, timestamp_at(3), None),
        ("a", "site.example", "unknown", timestamp_at(4), None),
    ]
    assert_rows_equal(
        build_validity_intervals(make_df(spark, entries, ENTRY_SCHEMA)),
        [
            ("a", "site.example", "block", None, timestamp_at(1)),
            ("a", "site.example", "block", timestamp_at(2), timestamp_at(5)),
            ("a", "site.example", "allow", timestamp_at(5), timestamp_at(7)),
            (None, "site.example/Path", "block", timestamp_at(3), None),
        ],
    )


def test_matches_whole_host_labels_and_path_segments_and_preserves_edge_case_rows(
    spark,
):
    blocked_urls = [
        "HTTPS://user:pw@WWW.Bad.Example.:8443/x?y#z",
        " bad.example ",
        f"http://{'a.' * 20_000}bad.example/{'b/' * 20_000}",
        "http://ok.example//ads/1",
        "http://192.0.2.1/",
        "http://[2001:DB8::1]:80/",
    ]
    unmatched_urls = [
        "http://notbad.example",
        "http://bad.example.org",
        "http://bad.example@ok.example/?u=bad.example",
        "http://ok.example/adsense",
        "http://ok.example/Ads",
        "http://198.51.2.1/",
        "",
        None,
    ]
    rules = ["bad.example", "ok.example/ads", "192.0.2.1", "2.1", "[2001:db8::1]"]
    captures = [
        (None, url, timestamp_at(0)) for url in [*blocked_urls, *unmatched_urls] * 2
    ] + [(1, "http://bad.example", None)]
    decisions = run_url_lists(
        spark, captures, [(None, rule, "block", None, None) for rule in rules]
    )
    expected = [(*row, row[1] in blocked_urls) for row in captures]
    assert_rows_equal(
        decisions.select("page_id", "url", "fetched_at", "blocked"), expected
    )


def expected_decision(host, path, fetched_at, entries):
    active_rules = []
    for (list_name, rule), history in group_by(
        entries, lambda entry: entry[:2]
    ).items():
        domain, _, prefix = rule.partition("/")
        prior_entries = [
            (dated_at, ACTIONS.index(action), end or timestamp_at(999))
            for *_, action, dated_at, end in history
            if dated_at <= fetched_at
        ]
        if (
            prior_entries
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"/{prefix}/" if prefix else "/")
        ):
            _, precedence, expires_at = max(prior_entries)
            if precedence and fetched_at < expires_at:
                active_rules.append(
                    (
                        -len(domain),
                        -len(rule),
                        -precedence,
                        list_name,
                        rule,
                        ACTIONS[precedence],
                    )
                )
    return min(active_rules)[3:] if active_rules else (None, None, None)


def test_decisions_match_replay_with_skewed_hosts(spark):
    rng = Random(1)
    hosts = ["a.example", "www.a.example", "b.example", "example"]
    paths = ["", "/x", "/x/y", "/z"]
    entries = [
        (
            rng.choice("PQ"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            timestamp_at(start),
            expires_at,
        )
        for start in rng.choices(range(5, 40), k=120)
        for expires_at in [rng.choice([None, timestamp_at(start + rng.randrange(6))])]
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), timestamp_at(rng.randrange(45)))
        for _ in range(300)
    ]
    captures += [("a.example", f"/page{n}", timestamp_at(n % 45)) for n in range(6000)]
    decisions = run_url_lists(
        spark,
        [
            (page_id, f"http://{host}{path}", fetched_at)
            for page_id, (host, path, fetched_at) in enumerate(captures)
        ],
        entries,
    )
    expected = [
        (page_id, *expected_decision(*capture, entries))
        for page_id, capture in enumerate(captures)
    ]
    assert_rows_equal(
        decisions.select("page_id", "list_name", "rule", "action"), expected
    )
    assert {row[3] for row in expected} == {None, "allow", "block"}


def test_handles_empty_captures_or_entries(spark):
    assert run_url_lists(
        spark, [], [("a", "site.example", "block", None, None)]
    ).isEmpty()
    assert_rows_equal(
        run_url_lists(spark, [(1, "http://site.example", timestamp_at(0))], []).select(
            "blocked", "rule"
        ),
        [(False, None)],
    )
