"""Purchases credited to offers, audited rewards, spend around completions and score drift against SQL."""

import pytest

from offerlens.plans import campaign as C
from offerlens.plans import drift as D
from tests.conftest import check_against_sql


@pytest.mark.parametrize("job,sql,keys", [
    (C.attribute_purchases, C.ATTRIBUTE_PURCHASES_SQL, ["row_id"]),
    (C.audit_rewards, C.AUDIT_REWARDS_SQL, ["row_id"]),
    (C.spend_after_completion, C.SPEND_AFTER_COMPLETION_SQL, ["offer_id"]),
    (D.score_drift_by_version, D.SCORE_DRIFT_BY_VERSION_SQL, ["model_version", "week"]),
])
def test_jobs_match_sql(spark, folder, job, sql, keys):
    assert len(check_against_sql(job(spark, folder), sql, folder, keys)) > 0
