"""Period card files, the comparison of archived with computed cards, and audit samples."""

import math
import os

from cardlake.operators.cards import METRICS
from cardlake.operators.responses_reports import sample_attempts_for_audit

NUMBERS = ", ".join(f"{m} long" for m in METRICS)


def test_audit_sample_has_the_wanted_size_and_every_outcome(spark):
    n, fraction = 40_000, 0.05
    attempts = spark.range(n).selectExpr("id as attempt_id", "'x' as login", "date'2025-01-01' as run_date", "if(id = 7, 'api_error', 'ok') as outcome", "'{}' as body")
    ids = {r.attempt_id for r in sample_attempts_for_audit(attempts, fraction, 3).collect()}
    assert abs(len(ids) - n * fraction) <= 3 * math.sqrt(n * fraction * (1 - fraction)) + 2
    assert 7 in ids
    assert ids == {r.attempt_id for r in sample_attempts_for_audit(attempts.repartition(5), fraction, 3).collect()}
