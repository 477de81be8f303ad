"""Profile cleaning: age coercion and imputation, income imputation and
clamping, membership day numbers, gender flags and scaling.

Age and income are fitted apart from each other, each in two steps: the
second reads the values that the first has filled.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.scalar import clip, coerce_numeric, date_to_epoch
from offerlens.operators.clean import gaussian_draw
from offerlens.operators.encode import fit_minmax, minmax_expr
from offerlens.operators.quantiles import median_and_filled_quantiles
from offerlens.operators.stats import summary_stats
from offerlens.sources.tables import read_table

AGE_LO, AGE_HI, AGE_OUTLIER = 18.0, 100.0, 100.0
INCOME_QUANTILES = (0.01, 0.99)
GENDERS = ("F", "M", "O")
DEFAULT_SEED = 67


@dataclass
class ProfileFit:
    age_mean: float | None
    age_std: float | None
    age_mean2: float | None
    age_std2: float | None
    income_median: float | None
    income_lo: float | None
    income_hi: float | None


def _age0() -> F.Column:
    return coerce_numeric("age")


def _age1(fit: ProfileFit, seed: int) -> F.Column:
    if fit.age_mean is None:
        return _age0()
    draw = gaussian_draw(fit.age_mean, fit.age_std or 0.0, "row_id", seed, "fill:age", AGE_LO, AGE_HI)
    return F.coalesce(_age0(), draw)


def _age2(fit: ProfileFit, seed: int) -> F.Column:
    a1 = _age1(fit, seed)
    if fit.age_mean2 is None:
        return a1
    draw = gaussian_draw(fit.age_mean2, fit.age_std2 or 0.0, "row_id", seed, "outlier:age", AGE_LO, AGE_HI)
    return F.when(a1 > AGE_OUTLIER, draw).otherwise(a1)


def _income1(fit: ProfileFit) -> F.Column:
    return F.coalesce(F.col("income"), F.lit(fit.income_median).cast("double"))


NO_FIT = ProfileFit(None, None, None, None, None, None, None)


def fit_age(profile: DataFrame, seed: int = DEFAULT_SEED) -> ProfileFit:
    """Mean and deviation of the ages as given, then of the ages with gaps filled."""
    first = profile.agg(F.avg(_age0()), F.stddev_samp(_age0())).first()
    fit = replace(NO_FIT, age_mean=first[0], age_std=first[1])
    second = profile.agg(F.avg(_age1(fit, seed)), F.stddev_samp(_age1(fit, seed))).first()
    return replace(fit, age_mean2=second[0], age_std2=second[1])


def fit_income(profile: DataFrame) -> ProfileFit:
    """The exact median income, and the exact clamping quantiles with gaps filled by it."""
    median, (lo, hi) = median_and_filled_quantiles(profile.select("income"), INCOME_QUANTILES)
    return replace(NO_FIT, income_median=median, income_lo=lo, income_hi=hi)


def fit_profile_cleaning(profile: DataFrame, seed: int = DEFAULT_SEED) -> ProfileFit:
    """Fit the age and income statistics over all profile records (repeats included)."""
    age, income = fit_age(profile, seed), fit_income(profile)
    return replace(age, income_median=income.income_median, income_lo=income.income_lo, income_hi=income.income_hi)


def cleaned_profile_values(profile: DataFrame, fit: ProfileFit | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Unscaled cleaned values per record: row_id, id, gender, age, age_replaced,
    income, member_day and the gender flags."""
    fit = fit or fit_profile_cleaning(profile, seed)
    income = _income1(fit)
    if fit.income_lo is not None:
        income = clip(income, fit.income_lo, fit.income_hi)
    a0 = _age0()
    replaced = a0.isNull() | (_age1(fit, seed) > AGE_OUTLIER)
    flags = {f"gender_{g}": F.coalesce((F.col("gender") == g).cast("double"), F.lit(0.0)) for g in GENDERS}
    flags["gender_Unknown"] = F.col("gender").isNull().cast("double")
    return profile.select(
        "row_id", "id", "gender", _age2(fit, seed).alias("age"), replaced.alias("age_replaced"),
        income.alias("income"), date_to_epoch("became_member_on").alias("member_day"),
        *[v.alias(k) for k, v in flags.items()])


GENDER_FLAGS = [f"gender_{g}" for g in GENDERS] + ["gender_Unknown"]


def coerce_age_from(profile: DataFrame) -> DataFrame:
    """Typed age text as a number: trimmed; not a finite number gives null."""
    return profile.select("row_id", _age0().alias("age"))


def impute_age_from(profile: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fill missing ages and redraw ages above 100, repeatably by seed and row_id."""
    fit = fit_age(profile, seed)
    a0 = _age0()
    return profile.select("row_id", _age2(fit, seed).alias("age"),
                          (a0.isNull() | (_age1(fit, seed) > AGE_OUTLIER)).alias("age_replaced"))


def impute_income_from(profile: DataFrame) -> DataFrame:
    """Fill missing income with the exact median, then clamp to the 1st/99th percentiles."""
    fit = fit_income(profile)
    income = _income1(fit)
    if fit.income_lo is not None:
        income = clip(income, fit.income_lo, fit.income_hi)
    return profile.select("row_id", income.alias("income"))


def membership_day_number_from(profile: DataFrame) -> DataFrame:
    """Membership date (yyyyMMdd) as days since 1970-01-01; a bad date fails the job."""
    return profile.select("row_id", date_to_epoch("became_member_on").alias("member_day"))


def clean_profiles_from(profile: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cleaned, min-max scaled and gender-encoded profile records."""
    values = cleaned_profile_values(profile, seed=seed)
    stats = fit_minmax(values, ["age", "income", "member_day"])
    return values.select(
        "row_id", "id",
        minmax_expr("age", *stats["age"]).alias("age"),
        minmax_expr("income", *stats["income"]).alias("income"),
        minmax_expr("member_day", *stats["member_day"]).alias("became_member_on"),
        *GENDER_FLAGS)


def profile_summary_stats_from(profile: DataFrame) -> DataFrame:
    """n, nulls, mean, min, max, std, adjusted skew and median of raw age and income."""
    return summary_stats(profile.select(_age0().alias("age"), "income"), ["age", "income"], with_nulls=True)


def coerce_age(spark: SparkSession, folder: str) -> DataFrame:
    return coerce_age_from(read_table(spark, folder, "profile"))


def impute_age(spark: SparkSession, folder: str) -> DataFrame:
    return impute_age_from(read_table(spark, folder, "profile"))


def impute_income(spark: SparkSession, folder: str) -> DataFrame:
    return impute_income_from(read_table(spark, folder, "profile"))


def membership_day_number(spark: SparkSession, folder: str) -> DataFrame:
    return membership_day_number_from(read_table(spark, folder, "profile"))


def clean_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return clean_profiles_from(read_table(spark, folder, "profile"))


def profile_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile_summary_stats_from(read_table(spark, folder, "profile"))


# Equivalent SQL (DuckDB), used by the tests to check each job, for the profile jobs, over a view named ``profile``.

def _sql_uniform(purpose: str, seed: int = DEFAULT_SEED) -> str:
    return (f"((('0x' || substr(md5('{seed}:{purpose}:' || CAST(row_id AS VARCHAR)), 1, 13))::BIGINT + 0.5)"
            f" / 4503599627370496.0)")


def _sql_normal(purpose: str) -> str:
    return (f"(sqrt(-2.0 * ln({_sql_uniform(purpose + ':u1')})) * cos(2.0 * pi() * {_sql_uniform(purpose + ':u2')}))")


def _sql_clip(x: str, lo: float = AGE_LO, hi: float = AGE_HI) -> str:
    return f"(CASE WHEN ({x}) < {lo} THEN {lo} WHEN ({x}) > {hi} THEN {hi} ELSE ({x}) END)"


CLEANED_PROFILE_CTE = f"""
p0 AS (
  SELECT row_id, id, gender, became_member_on, income,
         CASE WHEN isnan(TRY_CAST(trim(age, ' \t\n\r') AS DOUBLE)) OR isinf(TRY_CAST(trim(age, ' \t\n\r') AS DOUBLE))
              THEN NULL ELSE TRY_CAST(trim(age, ' \t\n\r') AS DOUBLE) END AS a0
  FROM profile),
s1 AS (SELECT avg(a0) AS m, stddev_samp(a0) AS s, quantile_cont(income, 0.5) AS med FROM p0),
p1 AS (
  SELECT p0.*, COALESCE(a0, {_sql_clip('s1.m + s1.s * ' + _sql_normal('fill:age'))}) AS a1,
         COALESCE(income, s1.med) AS i1
  FROM p0, s1),
s2 AS (SELECT avg(a1) AS m, stddev_samp(a1) AS s,
              quantile_cont(i1, 0.01) AS qlo, quantile_cont(i1, 0.99) AS qhi FROM p1),
cleaned AS (
  SELECT row_id, id, gender,
         CASE WHEN a1 > 100 THEN {_sql_clip('s2.m + s2.s * ' + _sql_normal('outlier:age'))} ELSE a1 END AS age,
         (a0 IS NULL OR a1 > 100) AS age_replaced,
         CASE WHEN i1 < s2.qlo THEN s2.qlo WHEN i1 > s2.qhi THEN s2.qhi ELSE i1 END AS income,
         CAST(strptime(CAST(became_member_on AS VARCHAR), '%Y%m%d')::DATE - DATE '1970-01-01' AS INTEGER) AS member_day,
         COALESCE(CAST(gender = 'F' AS DOUBLE), 0.0) AS gender_F,
         COALESCE(CAST(gender = 'M' AS DOUBLE), 0.0) AS gender_M,
         COALESCE(CAST(gender = 'O' AS DOUBLE), 0.0) AS gender_O,
         CAST(gender IS NULL AS DOUBLE) AS gender_Unknown
  FROM p1, s2)"""


def _sql_minmax(col: str, stats: str = "mm") -> str:
    return (f"CASE WHEN {stats}.hi_{col} > {stats}.lo_{col} THEN ({col} - {stats}.lo_{col}) / "
            f"({stats}.hi_{col} - {stats}.lo_{col}) WHEN {col} IS NOT NULL THEN 0.0 END")


CLEAN_PROFILES_CTE = CLEANED_PROFILE_CTE + """,
mm AS (SELECT min(age) AS lo_age, max(age) AS hi_age, min(income) AS lo_income, max(income) AS hi_income,
              CAST(min(member_day) AS DOUBLE) AS lo_member_day, CAST(max(member_day) AS DOUBLE) AS hi_member_day
       FROM cleaned),
clean_profiles AS (
  SELECT row_id, id, """ + _sql_minmax("age") + " AS age, " + _sql_minmax("income") + " AS income, " + \
    _sql_minmax("member_day") + """ AS became_member_on,
         gender_F, gender_M, gender_O, gender_Unknown
  FROM cleaned, mm)"""

COERCE_AGE_SQL = "WITH " + CLEANED_PROFILE_CTE + "\nSELECT row_id, a0 AS age FROM p0"
IMPUTE_AGE_SQL = "WITH " + CLEANED_PROFILE_CTE + "\nSELECT row_id, age, age_replaced FROM cleaned"
IMPUTE_INCOME_SQL = "WITH " + CLEANED_PROFILE_CTE + "\nSELECT row_id, income FROM cleaned"
MEMBERSHIP_DAY_NUMBER_SQL = ("SELECT row_id, CAST(strptime(CAST(became_member_on AS VARCHAR), '%Y%m%d')::DATE"
                             " - DATE '1970-01-01' AS INTEGER) AS member_day FROM profile")
CLEAN_PROFILES_SQL = "WITH " + CLEAN_PROFILES_CTE + "\nSELECT * FROM clean_profiles"


def _sql_stats(col: str, expr: str, src: str) -> str:
    return f"""
SELECT '{col}' AS column_name, count({expr}) AS n, CAST(count(*) - count({expr}) AS BIGINT) AS nulls,
       avg({expr}) AS mean, min({expr}) AS min, max({expr}) AS max,
       CASE WHEN count({expr}) < 2 THEN NULL ELSE stddev_samp({expr}) END AS std,
       CASE WHEN count({expr}) < 3 THEN NULL WHEN stddev_pop({expr}) = 0 THEN 0.0 ELSE skewness({expr}) END AS skew,
       quantile_cont({expr}, 0.5) AS median
FROM {src}"""


PROFILE_SUMMARY_STATS_SQL = ("WITH " + CLEANED_PROFILE_CTE + _sql_stats("age", "a0", "p0") + "\nUNION ALL"
                             + _sql_stats("income", "income", "p0"))
