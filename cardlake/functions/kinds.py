"""Contribution kinds.

Raw kinds arrive in mixed case and with stray white space.  They are compared after
trimming and upper-casing.  For aggregation each canonical kind also has a small integer
code, so that per-contribution reductions stay fixed-width and run as hash aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions.text import trim_ws

# The six contribution kinds the stats service knows, in code order 1..6.
CANONICAL_KINDS = ("COMMIT", "PULL_REQUEST", "ISSUE", "PULL_REQUEST_REVIEW", "REPOSITORY", "DISCUSSION")
# The three kinds that make a repository "contributed to".
CONTRIBUTED_KINDS = ("COMMIT", "ISSUE", "PULL_REQUEST")

OTHER = "OTHER"
COMMIT_CODE, PR_CODE, ISSUE_CODE = 1, 2, 3


def normalized_kind(kind: Column) -> Column:
    """Kind trimmed of white space and upper-cased (null stays null)."""
    return F.upper(trim_ws(kind))


def canonical_kind(kind: Column) -> Column:
    """Canonical kind, or null when the value is not one of the six kinds."""
    norm = normalized_kind(kind)
    return F.when(norm.isin(*CANONICAL_KINDS), norm)


def kind_code(kind: Column) -> Column:
    """1..6 for the canonical kinds in CANONICAL_KINDS order, 0 for anything else."""
    position = F.array_position(F.array(*[F.lit(k) for k in CANONICAL_KINDS]), normalized_kind(kind))
    return F.coalesce(position, F.lit(0)).cast("tinyint")


def kind_name(code: Column) -> Column:
    """Inverse of kind_code; code 0 becomes OTHER."""
    names = F.array(*[F.lit(k) for k in CANONICAL_KINDS])
    return F.when(code.between(1, len(CANONICAL_KINDS)), F.element_at(names, code.cast("int"))).otherwise(F.lit(OTHER))


def code_of(name: str) -> int:
    return CANONICAL_KINDS.index(name) + 1
