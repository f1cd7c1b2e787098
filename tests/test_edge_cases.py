"""Hand-built edge cases: small tables made up for the tests, including odd rows."""

import datetime as dt
import os
import xml.etree.ElementTree as ET

import pytest
from cardlake.operators import cards as cd
from cardlake.operators import responses as rs
from cardlake.sources.tables import ACCOUNTS, API_RESPONSES, CONTRIBUTION_LOG, REPOSITORIES

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def responses(spark, rows):
    """rows: (attempt_id, login, status, remaining, body[, fetched offset minutes, run_date])"""
    full = []
    for r in rows:
        aid, login, status, remaining, body = r[:5]
        minutes = r[5] if len(r) > 5 else aid
        day = r[6] if len(r) > 6 else dt.date(2025, 3, 1)
        full.append((aid, login, day, T0 + dt.timedelta(minutes=minutes), status, remaining, "1740800000", body))
    return spark.createDataFrame(full, API_RESPONSES)


# Made-up response bodies covering the decoding rules.
DECODE_CASES = [
    ("{}", False, (0, 0, 0, 0, 0, 0)),
    ('{"data":{"user":null}}', False, (0, 0, 0, 0, 0, 0)),
    ('{"errors":[]}', False, (0, 0, 0, 0, 0, 0)),
    ('{"errors":{}}', True, None),
    ('{"data":{"user":{"repositories":{"nodes":[null,{},{"stargazerCount":4}]}}}}', False, (4, 0, 0, 0, 0, 0)),
    ('{"data":{"user":{"contributionsCollection":{"totalCommitContributions":-7}}}}', False, (0, -7, 0, 0, 0, 0)),
    ('{"data":{"user":{"contributionsCollection":{"totalCommitContributions":"7"}}}}', True, None),
    ('{"data":{"user":{"contributionsCollection":{"totalCommitContributions":7.0}}}}', True, None),
    ('{"data":{"user":{"contributionsCollection":{"totalCommitContributions":1e2}}}}', True, None),
    ('{"data":{"user":{"contributionsCollection":{"totalCommitContributions":9223372036854775808}}}}', True, None),
    ('{"data":{"user":{"contributionsCollection":{"totalCommitContributions":1,"totalCommitContributions":5}}}}',
     False, (0, 5, 0, 0, 0, 0)),
    ('{"data":', True, None),
    ("[{}]", True, None),
    ("5", True, None),
    ("{'data':{}}", True, None),
    ("", True, None),
    ("   ", True, None),
    ("{} x", True, None),
    ("{}{}", True, None),
    ("{}]", True, None),
    ("null", False, (0, 0, 0, 0, 0, 0)),
    (" null\n", False, (0, 0, 0, 0, 0, 0)),
    ('{"DATA":{"user":{"contributionsCollection":{"totalCommitContributions":3}}}}', False, (0, 0, 0, 0, 0, 0)),
    ('{"errors":[{"message":5,"type":"X"}]}', True, None),
    ('{"errors":[{"message":"m","type":{"a":1}}]}', True, None),
    ("<html><body>502 Bad Gateway</body></html>", True, None),
]


@pytest.mark.parametrize("body,malformed,card", DECODE_CASES)
def test_decoding_rules(spark, body, malformed, card):
    df = rs.with_card(rs.classified(responses(spark, [(1, "u", 200, "10", body)])))
    row = df.select("is_malformed", "outcome", *cd.METRICS).first()
    assert row["is_malformed"] is malformed
    if card is not None:
        assert tuple(row[m] for m in cd.METRICS) == card


def test_decode_full_body(spark):
    # A made-up body with a value of its own for every counter.
    body = ('{"data":{"user":{"contributionsCollection":{"totalCommitContributions":61,"totalIssueContributions":7,'
            '"totalPullRequestContributions":18,"contributionCalendar":{"totalContributions":93}},'
            '"repositoriesContributedTo":{"totalCount":4},"repositories":{"nodes":[{"stargazerCount":12},'
            '{"stargazerCount":0},{"stargazerCount":3}]}}}}')
    row = rs.attempt_cards(rs.classified(responses(spark, [(1, "u", 200, "812", body)]))).first()
    assert (row.total_stars, row.total_commits, row.total_prs, row.total_issues, row.contributed_to,
            row.total_contributions) == (15, 61, 18, 7, 4, 93)


@pytest.mark.parametrize("body", ["{},0] junk", "{}]", "{},{}", "{}] ,[", "{}]}"])
def test_text_after_the_body_is_malformed(spark, body):
    assert rs.classified(responses(spark, [(1, "u", 200, "10", body)])).first().outcome == "malformed"


def test_node_count_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert rs.response_stars(rs.classified(responses(spark, [(1, "u", 200, "10", "{}")]))).first().node_count == 0
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_outcome_order(spark):
    good = '{"data":{"user":{}}}'
    rows = [
        (1, "a", 403, "0", good),            # http error wins over the quota header
        (2, "a", 200, "0", '{"data":'),      # quota header wins over a broken body
        (3, "a", 200, "00", good),           # only the exact text "0" means no quota left
        (4, "a", 200, " 0", good),
        (5, "a", None, "10", good),          # no status: transport error
        (6, "a", 200, "10", None),           # no body: transport error
        (7, "a", 200, None, '{"data":null,"errors":[{"type":"RATE_LIMITED","message":"slow"}]}'),
        (8, "a", 401, None, '{"message":"denied"}'),
        (9, "a", 200, "", '{"errors":[null]}'),
    ]
    got = dict(rs.classify_responses(rs.classified(responses(spark, rows))).select("attempt_id", "outcome").collect())
    assert got == {1: "http_error", 2: "rate_limited", 3: "ok", 4: "ok", 5: "transport_error",
                   6: "transport_error", 7: "api_error", 8: "http_error", 9: "api_error"}


def test_run_resolution(spark):
    ok = '{"data":{"user":{"contributionsCollection":{"totalCommitContributions":%d}}}}'
    d1 = dt.date(2025, 3, 1)
    rows = [
        (1, "a", 500, None, "x", 1, d1), (2, "a", 200, None, ok % 2, 2, d1), (3, "a", 200, None, ok % 3, 3, d1),
        (4, "b", 500, None, "x", 1, d1), (5, "b", 503, None, "x", 5, d1),
        (6, "c", 200, None, ok % 6, 7, d1), (7, "c", 200, None, ok % 7, 7, d1),  # tie on time: smaller id
    ]
    df = rs.resolve_attempts(rs.classified(responses(spark, rows)))
    got = {r.login: (r.attempt_id, r.outcome, r.attempts, r.succeeded) for r in df.collect()}
    assert got == {"a": (2, "ok", 3, True), "b": (5, "http_error", 2, False), "c": (6, "ok", 2, True)}


def test_failed_day_keeps_older_card_and_late_rows_lose(spark):
    ok = '{"data":{"user":{"contributionsCollection":{"totalCommitContributions":%d}}}}'
    d1, d2, d3 = dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)
    rows = [(2, "a", 200, None, ok % 2, 10, d2), (3, "a", 500, None, "x", 20, d3), (1, "a", 200, None, ok % 1, 30, d1)]
    got = rs.archive_cards(rs.classified(responses(spark, rows))).first()
    assert (got.run_date, got.total_commits) == (d2, 2)


def _log(spark, rows):
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    out = []
    for cid, user, repo, kind, occurred, ingested in rows:
        out.append((cid, user, repo, kind, None if occurred is None else base + dt.timedelta(hours=occurred),
                    base + dt.timedelta(hours=ingested), False))
    return spark.createDataFrame(out, CONTRIBUTION_LOG)


def _accounts(spark, ids):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, f"user{i}", "User", None, ts, None) for i in ids], ACCOUNTS)


def _repos(spark, rows):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(r, o, f"r{r}", False, False, s, ts, None) for r, o, s in rows], REPOSITORIES)


def test_period_bounds_and_kinds(spark):
    start, end = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    log = _log(spark, [
        (1, 1, 10, "COMMIT", 0, 1),          # exactly at start: kept
        (2, 1, 10, " issue ", 5, 6),         # dirty kind still an issue
        (3, 1, 20, "DISCUSSION", 6, 7),      # counts in total only
        (4, 1, 30, "COMMIT", 24, 25),        # exactly at end: dropped
        (5, 1, 40, None, 7, 8),              # null kind counts in total
        (6, 1, 50, "COMMIT", None, 8),       # null time never counts
        (7, 1, 60, "COMMIT", 30, 9),         # first delivery outside the period...
        (7, 1, 60, "COMMIT", 3, 40),         # ...so a later redelivery inside does not count
        (8, 1, 70, "PULL_REQUEST", 2, 3),
        (8, 1, 70, "PULL_REQUEST", 2, 3),    # exact copy
        (9, 999, 10, "COMMIT", 2, 3),        # user without an account
    ])
    cards = cd.activity_cards(_accounts(spark, [1, 2]), _repos(spark, []), log, start, end).collect()
    got = {r.account_id: tuple(r[m] for m in cd.METRICS) for r in cards}
    assert got == {1: (0, 1, 1, 1, 2, 5), 2: (0, 0, 0, 0, 0, 0)}


def test_star_cap(spark):
    repos = _repos(spark, [(i, 1, 1) for i in range(1, 102)] + [(500, None, 7), (501, 2, None)])
    capped = {r.owner_id: r.total_stars for r in cd.total_stars(repos, 100).collect()}
    uncapped = {r.owner_id: r.total_stars for r in cd.total_stars(repos, None).collect()}
    assert capped == {1: 100, 2: 0} and uncapped == {1: 101, 2: 0}


def test_select_users_is_exact(spark):
    from cardlake.sources.tables import COHORT_MEMBERS

    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    members = spark.createDataFrame(
        [("c", "user1", ts), ("c", "user1", ts), ("c", " user2", ts), ("c", "USER3", ts), ("c", "nobody", ts),
         ("c", None, ts), ("d", "user4", ts)], COHORT_MEMBERS)
    got = sorted(r.account_id for r in cd.select_users(_accounts(spark, [1, 2, 3, 4]), members, "c").collect())
    assert got == [1]


def _xml_values(svg):
    root = ET.fromstring(svg)
    ns = {"s": "http://www.w3.org/2000/svg"}
    out = {}
    for g in root.iter("{http://www.w3.org/2000/svg}g"):
        if g.get("class") == "stat":
            label = g.find("s:text[@class='label']", ns).text
            value = g.find("s:text[@class='value']", ns).text
            out[g.get("data-metric")] = (label, value)
    return root, out


def _bus_factor_brute(counts):
    """Smallest k such that the k largest counts cover at least half of their sum."""
    total, covered = sum(counts), 0
    for k, n in enumerate(sorted(counts, reverse=True), start=1):
        covered += n
        if 2 * covered >= total:
            return k


def test_repository_bus_factor_hand_built(spark):
    from cardlake.operators.activity_reports import repository_bus_factor

    # Made-up log: repo 10 has counts 3,1,1 (total 5, top user covers 3 >= 2.5); repo 20
    # has four users with 2 each (two needed, a tie inside the crossing level); repo 30
    # has one user whose second delivery of the same contribution must not count twice,
    # plus a contribution outside the period and one with no time.
    rows = [
        (1, 1, 10, "COMMIT", 1, 1), (2, 1, 10, "COMMIT", 2, 2), (3, 1, 10, "PR", 3, 3),
        (4, 2, 10, "ISSUE", 4, 4), (5, 3, 10, "COMMIT", 5, 5),
        (6, 4, 20, "COMMIT", 1, 1), (7, 4, 20, "COMMIT", 2, 2), (8, 5, 20, "COMMIT", 1, 1), (9, 5, 20, "X", 2, 2),
        (10, 6, 20, "COMMIT", 1, 1), (11, 6, 20, "COMMIT", 2, 2), (12, 7, 20, "COMMIT", 1, 1),
        (13, 7, 20, "COMMIT", 2, 2),
        (14, 8, 30, "COMMIT", 1, 1), (14, 8, 30, "COMMIT", 1, 9),
        (15, 8, 30, "COMMIT", -5, 1), (16, 8, 30, "COMMIT", None, 1),
        (17, 9, None, "COMMIT", 1, 1),
    ]
    got = repository_bus_factor(_log(spark, rows), dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1))
    by_repo = {r.repo_id: (r.contributions, r.contributors, r.bus_factor, r.top_share) for r in got.collect()}
    assert by_repo == {10: (5, 3, 1, 0.6), 20: (8, 4, 2, 0.25), 30: (1, 1, 1, 1.0)}


def test_repository_bus_factor_matches_brute_force(spark):
    import random

    from cardlake.operators.activity_reports import repository_bus_factor

    rng = random.Random(11)
    rows, cid, counts = [], 0, {}
    for repo in range(1, 40):
        # Skewed made-up counts so levels repeat and one user often dominates.
        for user in range(rng.randint(1, 12)):
            n = rng.choice([1, 1, 2, 3, 5, 8, 40])
            counts.setdefault(repo, []).append(n)
            for _ in range(n):
                cid += 1
                rows.append((cid, user, repo, "COMMIT", rng.randint(0, 5000), 1))
    got = repository_bus_factor(_log(spark, rows), dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1))
    actual = {r.repo_id: (r.contributions, r.contributors, r.bus_factor) for r in got.collect()}
    expected = {repo: (sum(c), len(c), _bus_factor_brute(c)) for repo, c in counts.items()}
    assert actual == expected


def test_card_rank_movement_hand_built(spark):
    from cardlake.operators.activity_reports import card_rank_movement
    from cardlake.sources.tables import COHORT_MEMBERS, REPORT_PERIODS

    utc = dt.timezone.utc
    jan, feb, mar = (dt.datetime(2025, m, 1, tzinfo=utc) for m in (1, 2, 3))
    # Made-up periods: two consecutive months, and a two-month period that ends where
    # February starts only in name (different length), so it pairs with nothing.
    periods = spark.createDataFrame(
        [(1, "Jan", jan, feb), (2, "Feb", feb, mar), (3, "Dec-Jan", dt.datetime(2024, 12, 1, tzinfo=utc), feb)],
        REPORT_PERIODS,
    )
    accounts = spark.createDataFrame(
        [(i, f"u{i}", "User", None, jan, None) for i in (1, 2, 3, 4)], ACCOUNTS
    )
    # Made-up cohort rows: a padded login, a repeated row, and a login with no account.
    members = spark.createDataFrame(
        [("team", " u1 ", jan), ("team", "u2", jan), ("team", "u2", jan), ("team", "u3", jan), ("team", "ghost", jan)],
        COHORT_MEMBERS,
    )
    # January (hours 0-743): u1 3, u2 1, u3 1.  February: u2 2, u3 2, u1 0.
    log = _log(spark, [
        (1, 1, 10, "COMMIT", 1, 1), (2, 1, 10, "COMMIT", 2, 2), (3, 1, 10, "COMMIT", 3, 3),
        (4, 2, 10, "COMMIT", 4, 4), (5, 3, 10, "COMMIT", 5, 5),
        (6, 2, 10, "COMMIT", 800, 800), (7, 2, 10, "COMMIT", 801, 801),
        (8, 3, 10, "COMMIT", 802, 802), (9, 3, 10, "COMMIT", 803, 803), (9, 3, 10, "COMMIT", 803, 900),
        (10, 4, 10, "COMMIT", 804, 804),
    ])
    got = card_rank_movement(members, accounts, log, periods)
    rows = {(r.login, r.label, r.previous_label): (r.previous_total, r.total_contributions, r.previous_rank, r.rank,
                                                   r.rank_change) for r in got.collect()}
    assert rows == {
        ("u1", "Feb", "Jan"): (3, 0, 1, 3, -2),
        ("u2", "Feb", "Jan"): (1, 2, 2, 1, 1),
        ("u3", "Feb", "Jan"): (1, 2, 2, 1, 1),
    }
