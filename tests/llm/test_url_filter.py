import random
from datetime import datetime, timedelta

from ordermill.llm import joins
from ordermill.llm.url_filter import apply_url_rules, build_validity_intervals
from tests.llm.support import find_python_nodes
from tests.support import create_df, rows

ENTRY_SCHEMA = "pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURE_SCHEMA = "n long, url string, fetched_at timestamp_ntz, rule string, fetch string, verdict string"


def hour_to_timestamp(hour):
    return None if hour is None else datetime(1970, 1, 1) + timedelta(hours=hour)


def entries(spark, rules):
    return create_df(
        spark,
        ENTRY_SCHEMA,
        [
            (p, a, hour_to_timestamp(start), hour_to_timestamp(end))
            for p, a, start, end in rules
        ],
    )


def run_url_filter(spark, captures, rules):
    capture_rows = [
        (n, url, hour_to_timestamp(hour), "x", "y", "z")
        for n, (url, hour) in enumerate(captures)
    ]
    result = apply_url_rules(
        create_df(spark, CAPTURE_SCHEMA, capture_rows), entries(spark, rules)
    )
    assert find_python_nodes(result) == [] and {"fetch", "verdict"} < set(
        result.columns
    )
    return [row[1:] for row in rows(result, "n", "blocked", "rule")]


def test_builds_validity_intervals_from_rule_changes(spark):
    rules = [
        ("A.example", "block", 1, None),
        ("a.example.", "block", 1, None),
        ("a.example", "allow", 1, None),
        ("a.example", "remove", 5, None),
        ("a.example", "block", 30, 40),
        ("a.example", "allow", 100, None),
        ("b.example", "block", 9, 9),
        ("b.example", "block", None, None),
        (None, "block", 1, None),
    ]
    micros_per_hour = 3_600_000_000
    assert rows(build_validity_intervals(entries(spark, rules))) == [
        ("a.example", "allow", 100 * micros_per_hour, None),
        ("a.example", "block", 1 * micros_per_hour, 5 * micros_per_hour),
        ("a.example", "block", 30 * micros_per_hour, 40 * micros_per_hour),
    ]


def test_most_specific_active_rule_takes_precedence(spark):
    rules = [
        ("bad.example", "block", 10, None),
        ("bad.example", None, 20, None),
        ("bad.example/ok", "allow", 0, None),
        ("[::1]", "block", 0, None),
    ]
    blocked = (True, "bad.example")
    unmatched = (False, None)
    cases = [
        (("http://bad.example/", 9), unmatched),
        (("http://bad.example/", 10), blocked),
        (("http://bad.example/", 10), blocked),
        (("http://bad.example/", 20), unmatched),
        (("HTTPS://me:pw@WWW.Bad.Example.:8080?q=/ok", 15), blocked),
        (("https://bad.example/ok/page#top", 15), (False, "bad.example/ok")),
        (("https://bad.example/okay", 15), blocked),
        (("https://notbad.example/", 15), unmatched),
        (("https://bad.example@good.example/", 15), unmatched),
        (("http://[::1]:80/a", 15), (True, "[::1]")),
        (("http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000, 15), blocked),
        (("bad.example", None), unmatched),
        ((None, 15), unmatched),
        (("", 15), unmatched),
    ]
    assert run_url_filter(spark, [case for case, _ in cases], rules) == [
        expected for _, expected in cases
    ]


def test_normalizes_paths_before_matching_rules(spark):
    patterns = [
        "a.example/ads",
        "a.example/café%20bar/x",
        "a.example/%E9",
        "a.example/100%",
    ]
    rules = [(pattern, "block", 0, None) for pattern in patterns]
    rules.append(("a.example/ads/ok", "allow", 0, None))
    ads_blocked = (True, "a.example/ads")
    unmatched = (False, None)
    cases = {
        "%61d%73/x": ads_blocked,
        "./ads": ads_blocked,
        "../../ads": ads_blocked,
        "x/y/%2e%2E/../ads": ads_blocked,
        "ads/ok/../banner": ads_blocked,
        "ads/..": unmatched,
        "ads%2Fx": unmatched,
        "%2561ds": unmatched,
        "caf%c3%a9%20bar/x/y": (True, "a.example/caf%C3%A9%20bar/x"),
        "café+bar/x": unmatched,
        "%E9": (True, "a.example/%E9"),
        "%E8": unmatched,
        "100%/x": (True, "a.example/100%"),
    }
    captures = [(f"http://a.example/{path}", 1) for path in cases]
    assert dict(zip(cases, run_url_filter(spark, captures, rules))) == cases


def test_frequently_updated_rule_matches_changelog_replay(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    rng = random.Random(0)
    actions = ["block", "allow", "remove"]
    rules = [
        ("hot.example", rng.choice(actions), hour, rng.choice([None, hour + 9]))
        for hour in sorted(rng.sample(range(-500, 3000), 300))
    ]
    captures = [("http://hot.example/", rng.randrange(-600, 3200)) for _ in range(600)]

    def replay_until(hour):
        _, action, _, expiry = [
            (None,) * 4,
            *(entry for entry in rules if entry[2] <= hour),
        ][-1]
        is_active = action in ("block", "allow") and (expiry is None or hour < expiry)
        return (action == "block", "hot.example") if is_active else (False, None)

    assert run_url_filter(spark, captures, rules) == [
        replay_until(hour) for _, hour in captures
    ]


def test_empty_tables(spark):
    assert run_url_filter(spark, [("http://a.example", 1)], []) == [(False, None)]
    assert run_url_filter(spark, [], [("a.example", "block", 0, None)]) == []
