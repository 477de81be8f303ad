import pytest

from offerlens.plans import features as FE
from offerlens.plans import offers as O
from tests.conftest import check_against_sql


@pytest.mark.parametrize("job,sql,keys", [
    (O.encode_offers, O.ENCODE_OFFERS_SQL, ["id"]),
    (O.offer_performance, O.OFFER_PERFORMANCE_SQL, ["offer_id"]),
    (O.channel_performance, O.CHANNEL_PERFORMANCE_SQL, ["channel"]),
    (O.offer_response_latency, O.OFFER_RESPONSE_LATENCY_SQL, ["offer_id"]),
    (O.customer_offer_funnel, O.CUSTOMER_OFFER_FUNNEL_SQL, ["person", "offer_id"]),
    (O.channel_reach_by_segment, O.CHANNEL_REACH_BY_SEGMENT_SQL, ["channel", "gender"]),
    (FE.customer_rollup, FE.CUSTOMER_ROLLUP_SQL, ["person"]),
    (FE.label_customers, FE.LABEL_CUSTOMERS_SQL, ["person"]),
    (FE.customer_features, FE.CUSTOMER_FEATURES_SQL, ["person", "profile_row_id"]),
    (FE.completion_summary, FE.COMPLETION_SUMMARY_SQL, []),
    (FE.customer_feature_correlations, FE.CUSTOMER_FEATURE_CORRELATIONS_SQL, ["feature"]),
    (FE.cut_off_customers, FE.CUT_OFF_CUSTOMERS_SQL, ["person", "profile_row_id"]),
])
def test_jobs_match_sql(spark, folder, job, sql, keys):
    check_against_sql(job(spark, folder), sql, folder, keys)


def test_features_in_unit_range(spark, folder):
    df = FE.customer_features(spark, folder).toPandas()
    feats = df[FE.FEATURES]
    assert ((feats >= 0) & (feats <= 1)).all().all()
    assert set(df[FE.LABEL].unique()) <= {0.0, 1.0}


APPROX_EXACT_SQL = """
SELECT json_extract_string(replace(value, chr(39), '"'), '$."offer id"') AS offer_id, count(DISTINCT person) AS n
FROM transcript WHERE event = 'offer received' AND person IS NOT NULL
GROUP BY 1 HAVING offer_id IS NOT NULL"""


def test_approx_distinct_customers_within_error(spark, folder):
    import math
    from tests.conftest import duck
    got = O.approx_distinct_customers_per_offer(spark, folder).toPandas().set_index("offer_id")["customers"]
    exact = duck(folder).sql(APPROX_EXACT_SQL).df().set_index("offer_id")["n"]
    assert set(got.index) == set(exact.index)
    for offer, n in exact.items():
        bound = 0.05 if n >= 1000 else 0.10
        assert abs(got[offer] - n) <= max(1, math.ceil(bound * n)), (offer, got[offer], n)
