"""A plain-Python statement of how fetch attempts are decoded and classified, used as a
brute-force check of the Spark jobs on a few thousand rows."""

import json

INT64 = (-(2 ** 63), 2 ** 63 - 1)


class Malformed(Exception):
    pass


def _reject_constant(name):
    raise Malformed(name)


def _int_or_none(v):
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, int) or not (INT64[0] <= v <= INT64[1]):
        raise Malformed("counter")
    return v


def _obj_or_none(v):
    if v is None or isinstance(v, dict):
        return v
    raise Malformed("object")


def _str_or_none(v):
    if v is None or isinstance(v, str):
        return v
    raise Malformed("string")


def decode(body):
    """None for a null body; else (is_malformed, fields)."""
    if body is None:
        return None
    if body.strip(" \t\n\r") == "null":
        doc = {}
    else:
        try:
            doc = json.loads(body, parse_constant=_reject_constant)
        except (ValueError, Malformed):
            return True, None
    try:
        if not isinstance(doc, dict):
            raise Malformed("top")
        data = _obj_or_none(doc.get("data")) or {}
        user = _obj_or_none(data.get("user")) or {}
        cc = _obj_or_none(user.get("contributionsCollection")) or {}
        cal = _obj_or_none(cc.get("contributionCalendar")) or {}
        rct = _obj_or_none(user.get("repositoriesContributedTo")) or {}
        repos = _obj_or_none(user.get("repositories")) or {}
        nodes = repos.get("nodes")
        if nodes is not None and not isinstance(nodes, list):
            raise Malformed("nodes")
        stars = None
        if nodes is not None:
            stars = []
            for n in nodes:
                n = _obj_or_none(n)
                stars.append(None if n is None else _int_or_none(n.get("stargazerCount")))
        errors = doc.get("errors")
        if errors is not None and not isinstance(errors, list):
            raise Malformed("errors")
        entries = None
        if errors is not None:
            entries = []
            for e in errors:
                e = _obj_or_none(e)
                entries.append(None if e is None else (_str_or_none(e.get("message")), _str_or_none(e.get("type"))))
        fields = {
            "commits": _int_or_none(cc.get("totalCommitContributions")),
            "issues": _int_or_none(cc.get("totalIssueContributions")),
            "prs": _int_or_none(cc.get("totalPullRequestContributions")),
            "calendar_total": _int_or_none(cal.get("totalContributions")),
            "contributed_count": _int_or_none(rct.get("totalCount")),
            "stars": stars,
            "errors": entries,
        }
    except Malformed:
        return True, None
    return False, fields


def classify(row):
    """(outcome, detail, decoded fields or None)."""
    dec = decode(row["body"])
    fields = dec[1] if dec else None
    if row["status_code"] is None or row["body"] is None:
        return "transport_error", None, fields
    if row["status_code"] != 200:
        return "http_error", row["body"], fields
    if row["rate_limit_remaining"] == "0":
        return "rate_limited", row["rate_limit_reset"], fields
    if dec[0]:
        return "malformed", None, None
    if fields["errors"]:
        return "api_error", None, fields
    return "ok", None, fields


def card(fields):
    def z(v):
        return 0 if v is None else v

    return (
        sum(s for s in (fields["stars"] or []) if s is not None),
        z(fields["commits"]), z(fields["prs"]), z(fields["issues"]),
        z(fields["contributed_count"]), z(fields["calendar_total"]),
    )
