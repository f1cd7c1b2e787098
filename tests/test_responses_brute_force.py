"""The response-archive jobs against a plain-Python brute force over every attempt."""

import datetime as dt
import json
from collections import defaultdict

import pytest

from cardlake.operators import responses as rs
from cardlake.operators.responses_reports import blanked_cards, card_versions
from cardlake.plans import queries
from cardlake.sources.tables import API_RESPONSES
from response_reference import classify, decode

FOLDERS = ["sf0.01", "odd"]


def _utc(v):
    if v is not None and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=FOLDERS)
def archive(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    raw = [r.asDict() for r in spark.read.parquet(f"{root}/api_responses.parquet").collect()]
    for r in raw:
        r["fetched_at"] = _utc(r["fetched_at"])
        r["outcome"], r["detail"], r["fields"] = classify(r)
    return root, raw


def _runs(raw):
    runs = defaultdict(list)
    for r in raw:
        runs[(r["login"], r["run_date"])].append(r)
    return runs


def _first_ok(attempts):
    oks = [a for a in attempts if a["outcome"] == "ok"]
    return min(oks, key=lambda a: (a["fetched_at"], a["attempt_id"])) if oks else None


def _run_cards(raw):
    out = {}
    for (login, day), attempts in _runs(raw).items():
        a = _first_ok(attempts)
        if a:
            out[(login, day)] = (a, len(attempts))
    return out


def _latest(raw, as_of=None):
    best = {}
    for (login, day), (a, _) in _run_cards(raw).items():
        if as_of is not None and day > as_of:
            continue
        if login not in best or day > best[login][0]:
            best[login] = (day, a)
    return best


def _cards_by_login(raw):
    out = {}
    for (login, day), (a, _) in sorted(_run_cards(raw).items()):
        out.setdefault(login, []).append((day, a))
    return out


def _has_user(body):
    return bool(((json.loads(body) or {}).get("data") or {}).get("user") is not None)


def test_versions_and_blanks_of_one_login(spark):
    good, blank = '{"data":{"user":{"contributionsCollection":{"totalCommitContributions":%d}}}}', '{"data":{"user":null}}'
    bodies = [blank, good % 1, good % 1, None, blank, "null", good % 2, good % 1, blank]
    rows = [(i, "ann", dt.date(2025, 3, i + 1), dt.datetime(2025, 3, i + 1), 200, "9", None, b) for i, b in enumerate(bodies)]
    classified = rs.classified(spark.createDataFrame(rows, API_RESPONSES))
    versions = [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.runs, r.total_commits) for r in card_versions(classified).orderBy("version").collect()]
    assert versions == [(1, 1, 2, 1, 0), (2, 2, 5, 2, 1), (3, 5, 7, 2, 0), (4, 7, 8, 1, 2), (5, 8, 9, 1, 1), (6, 9, None, 1, 0)]
    blanks = [(r.run_date.day, r.last_good_date and r.last_good_date.day, r.repaired_on and r.repaired_on.day) for r in blanked_cards(classified).orderBy("run_date").collect()]
    assert blanks == [(1, None, 2), (5, 3, 7), (6, 3, 7), (9, 8, None)]
