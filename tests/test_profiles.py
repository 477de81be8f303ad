import pytest

from offerlens.plans import profiles as P
from tests.conftest import check_against_sql


@pytest.mark.parametrize("job,sql,keys", [
    (P.coerce_age, P.COERCE_AGE_SQL, ["row_id"]),
    (P.impute_age, P.IMPUTE_AGE_SQL, ["row_id"]),
    (P.impute_income, P.IMPUTE_INCOME_SQL, ["row_id"]),
    (P.membership_day_number, P.MEMBERSHIP_DAY_NUMBER_SQL, ["row_id"]),
    (P.clean_profiles, P.CLEAN_PROFILES_SQL, ["row_id"]),
    (P.profile_summary_stats, P.PROFILE_SUMMARY_STATS_SQL, ["column_name"]),
])
def test_profile_jobs_match_sql(spark, folder, job, sql, keys):
    check_against_sql(job(spark, folder), sql, folder, keys)


def test_impute_age_laws(spark, folder):
    rows = P.impute_age(spark, folder).toPandas()
    raw = P.coerce_age(spark, folder).toPandas().set_index("row_id")["age"]
    assert rows["age"].notna().all()
    replaced = rows[rows.age_replaced]
    assert replaced["age"].between(18, 100).all()
    kept = rows[~rows.age_replaced].set_index("row_id")["age"]
    assert (kept == raw.loc[kept.index]).all()


def test_age_draws_ignore_partitioning(spark, folder):
    from offerlens.sources import read_table
    prof = read_table(spark, folder, "profile")
    a = P.impute_age_from(prof).toPandas().sort_values("row_id").reset_index(drop=True)
    b = P.impute_age_from(prof.repartition(7)).toPandas().sort_values("row_id").reset_index(drop=True)
    assert (a["age"] - b["age"]).abs().max() < 1e-9


def test_coerce_age_small_cases(spark):
    df = spark.createDataFrame([(1, "41"), (2, " 4 "), (3, "n/a"), (4, "NaN"), (5, None), (6, "47.0"), (7, "118")],
                               "row_id long, age string")
    got = dict(P.coerce_age_from(df).collect())
    assert got == {1: 41.0, 2: 4.0, 3: None, 4: None, 5: None, 6: 47.0, 7: 118.0}
