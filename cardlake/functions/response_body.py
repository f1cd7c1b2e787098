"""Strict decoding of archived stats-API response bodies.

A body decodes when, after optional surrounding white space, it is exactly one JSON object
of the stats shape (or the literal ``null``, read as an empty object).  Keys match
exactly; unknown keys are ignored; a repeated key keeps its last value.  Counters must be
JSON integers within signed 64 bits.

``from_json`` alone is lenient in three ways, each closed here with a built-in expression
so decoding stays in the JVM:

* trailing text after the object is accepted: the body is also wrapped as
  ``[body,0]`` and must be a JSON array of exactly two elements;
* empty or blank text gives a null struct without a corrupt-record mark: a null parse
  is malformed;
* string fields accept any JSON value: error ``message`` and ``type`` are parsed as
  VARIANT and must be strings or null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_body"

# Fixed shape of a stats response; every field may be absent or null.
BODY_SCHEMA = (
    "data STRUCT<user: STRUCT<"
    "contributionsCollection: STRUCT<"
    "totalCommitContributions: BIGINT, "
    "totalIssueContributions: BIGINT, "
    "totalPullRequestContributions: BIGINT, "
    "contributionCalendar: STRUCT<totalContributions: BIGINT>>, "
    "repositoriesContributedTo: STRUCT<totalCount: BIGINT>, "
    "repositories: STRUCT<nodes: ARRAY<STRUCT<stargazerCount: BIGINT>>>>>, "
    "errors ARRAY<STRUCT<message: VARIANT, type: VARIANT>>, "
    f"{CORRUPT} STRING"
)

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

_NULL_LITERAL = r"^[ \t\n\r]*null[ \t\n\r]*$"


def _string_or_null(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).isin("STRING", "VOID"), F.lit(True))


PARSED = "_parsed_body"
SINGLE = "_single_value"


def parse_columns(body: Column) -> dict[str, Column]:
    """The expensive parses of a body, to be materialised once as columns: the parsed
    struct and whether the text is exactly one JSON value."""
    return {
        PARSED: F.from_json(body, BODY_SCHEMA, JSON_OPTIONS),
        # An array that closes inside the body has the same length with and without more.
        SINGLE: (F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2)
        & (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1),
    }


def decode_columns(body: Column, parsed: Column | None = None, single_value: Column | None = None) -> dict[str, Column]:
    """Decoded columns of a body.

    Returns ``is_malformed`` (null for a null body) and ``payload``: the parsed struct
    when the body decodes, else null.  ``payload.errors`` holds message and type as text.
    Pass the columns of ``parse_columns`` as ``parsed`` and ``single_value`` to reuse
    parses already made.
    """
    if parsed is None or single_value is None:
        cols = parse_columns(body)
        parsed, single_value = cols[PARSED], cols[SINGLE]
    typed_errors = F.coalesce(
        F.forall(
            parsed["errors"],
            lambda e: e.isNull() | (_string_or_null(e["message"]) & _string_or_null(e["type"])),
        ),
        F.lit(True),
    )
    null_literal = body.rlike(_NULL_LITERAL)
    well_formed = (
        parsed.isNotNull() & parsed[CORRUPT].isNull() & F.coalesce(single_value, F.lit(False)) & typed_errors
    )
    is_malformed = F.when(body.isNull(), F.lit(None)).when(null_literal, F.lit(False)).otherwise(~well_formed)
    errors = F.transform(
        parsed["errors"],
        lambda e: F.when(
            e.isNotNull(),
            F.struct(
                F.variant_get(e["message"], "$", "string").alias("message"),
                F.variant_get(e["type"], "$", "string").alias("type"),
            ),
        ),
    )
    payload = F.when(
        ~is_malformed & ~null_literal,
        F.struct(parsed["data"].alias("data"), errors.alias("errors")),
    )
    return {"is_malformed": is_malformed, "payload": payload}


def body_fields(payload: Column) -> dict[str, Column]:
    """Decoded counters of a payload, null where absent."""
    user = payload["data"]["user"]
    cc = user["contributionsCollection"]
    nodes = user["repositories"]["nodes"]
    return {
        "commits": cc["totalCommitContributions"],
        "issues": cc["totalIssueContributions"],
        "prs": cc["totalPullRequestContributions"],
        "calendar_total": cc["contributionCalendar"]["totalContributions"],
        "contributed_count": user["repositoriesContributedTo"]["totalCount"],
        "stars": F.transform(nodes, lambda n: n["stargazerCount"]),
        "error_count": F.when(payload["errors"].isNotNull(), F.size(payload["errors"])),
    }


def star_total(stars: Column) -> Column:
    """Sum of the non-null star counts of a node list; 0 for null or empty."""
    return F.coalesce(
        F.aggregate(stars, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("bigint"))),
        F.lit(0).cast("bigint"),
    )


def card_columns(fields: dict[str, Column]) -> dict[str, Column]:
    """The six card metrics from decoded fields, zero where missing."""
    zero = F.lit(0).cast("bigint")
    return {
        "total_stars": star_total(fields["stars"]),
        "total_commits": F.coalesce(fields["commits"], zero),
        "total_prs": F.coalesce(fields["prs"], zero),
        "total_issues": F.coalesce(fields["issues"], zero),
        "contributed_to": F.coalesce(fields["contributed_count"], zero),
        "total_contributions": F.coalesce(fields["calendar_total"], zero),
    }
