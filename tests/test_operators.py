"""Small hand-built cases for the individual operators, including null and constant inputs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.scalar import coerce_numeric, date_to_epoch, list_literal_elements, name_labels
from offerlens.operators import clean, encode, order, stats


def one_col(spark, values, dtype="double", name="x"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"k long, {name} {dtype}")


def col_values(df, name="x"):
    return [r[name] for r in df.orderBy("k").collect()]


def test_coerce_numeric(spark):
    df = one_col(spark, ["41", " 4 ", "n/a", "NaN", None, "Infinity", "12.5"], "string")
    got = col_values(df.select("k", coerce_numeric("x").alias("x")))
    assert got == [41.0, 4.0, None, None, None, None, 12.5]


def test_date_to_epoch(spark):
    df = one_col(spark, [20170212, None], "int")
    assert col_values(df.select("k", date_to_epoch("x").alias("x"))) == [17209, None]
    bad = one_col(spark, [20170231], "int")
    with pytest.raises(Exception):
        bad.select(date_to_epoch("x")).collect()


def test_impute_median(spark):
    df = one_col(spark, [1.0, 2.0, 4.0, 10.0, None])
    assert col_values(clean.impute_median(df, "x")) == [1.0, 2.0, 4.0, 10.0, 3.0]


def test_clip_keeps_nulls(spark):
    df = one_col(spark, [5.0, 50.0, 200.0, None])
    assert col_values(clean.clip_column(df, "x", 18, 100)) == [18.0, 50.0, 100.0, None]


def test_winsorize(spark):
    got = col_values(clean.winsorize(one_col(spark, [1.0, 2.0, 4.0, 10.0]), "x"))
    assert got == pytest.approx([1.03, 2.0, 4.0, 9.82])


def test_gaussian_fill_and_outliers_repeatable(spark):
    df = one_col(spark, [17.0, 40.0, 100.0, 101.0, None])
    filled = clean.impute_gaussian(df, "x", key="k")
    redrawn = clean.resample_outliers(filled, "x", key="k")
    a = col_values(redrawn)
    assert a[:3] == [17.0, 40.0, 100.0]
    assert all(18 <= v <= 100 for v in a[3:])
    b = col_values(clean.resample_outliers(clean.impute_gaussian(df.repartition(3), "x", key="k"), "x", key="k"))
    assert a == b


def test_minmax_scale(spark):
    got = col_values(encode.minmax_scale(one_col(spark, [3.0, 7.0, 10.0, None]), ["x"]))
    assert got[0] == 0.0 and got[1] == pytest.approx(4 / 7) and got[2] == 1.0 and got[3] is None
    assert col_values(encode.minmax_scale(one_col(spark, [5.0, 5.0]), ["x"])) == [0.0, 0.0]


def test_one_hot_sorted_and_null_sets_no_flag(spark):
    out = encode.one_hot(one_col(spark, ["b", "a", None], "string"), "x")
    assert out.columns == ["k", "x_a", "x_b"]
    assert [(r.x_a, r.x_b) for r in out.orderBy("k").collect()] == [(0.0, 1.0), (1.0, 0.0), (0.0, 0.0)]


def test_multi_hot_elements_and_whole(spark):
    df = one_col(spark, ["['web', 'email']", "['email']", "['email','mobile']"], "string")
    el = encode.multi_hot(df, "x", mode="elements").orderBy("k").collect()
    assert [(r.x_email, r.x_web) for r in el] == [(1.0, 1.0), (1.0, 0.0), (1.0, 0.0)]
    assert el[2].x_mobile == 1.0
    whole = encode.multi_hot(df, "x", mode="whole")
    assert len([c for c in whole.columns if c.startswith("x_")]) == 3


def test_list_literal_elements_ignore_spacing(spark):
    df = one_col(spark, ["['web', 'email']", "['email','web']", '["web" , "email"]'], "string")
    got = [sorted(r[0]) for r in df.orderBy("k").select(list_literal_elements("x")).collect()]
    assert got == [["email", "web"]] * 3


def test_project_fill_drop_flags_label(spark):
    df = spark.createDataFrame([(1, None, True, 2), (2, "F", None, 0)], "k long, g string, b boolean, c long")
    assert clean.project_columns(df, dtype=T.StringType).columns == ["g"]
    assert clean.project_columns(df, drop=["b"]).columns == ["k", "g", "c"]
    assert [r.g for r in clean.fill_constant(df, {"g": "Unknown"}).orderBy("k").collect()] == ["Unknown", "F"]
    assert clean.drop_incomplete(df).count() == 0
    flags = clean.flags_to_double(df).orderBy("k").collect()
    assert [r.b for r in flags] == [1.0, None]
    lab = clean.derive_label(df.withColumnRenamed("c", "offers_completed")).orderBy("k").collect()
    assert [r.completed for r in lab] == [1.0, 0.0] and "offers_completed" not in lab[0].asDict()


def test_name_labels(spark):
    df = one_col(spark, [0.0, 1.0])
    assert [r[0] for r in df.orderBy("k").select(name_labels("x")).collect()] == ["not completed", "completed"]


def test_summary_stats(spark):
    row = stats.summary_stats(one_col(spark, [1.0, 2.0, 4.0, 10.0, None]), ["x"], with_nulls=True).first()
    assert (row.n, row.nulls, row.min, row.max, row.median) == (4, 1, 1.0, 10.0, 3.0)
    assert row.mean == pytest.approx(4.25) and row.std == pytest.approx(4.031129)
    assert row.skew == pytest.approx(1.469335, rel=1e-6)
    const = stats.summary_stats(one_col(spark, [5.0, 5.0, 5.0]), ["x"]).first()
    assert const.skew == 0.0
    two = stats.summary_stats(one_col(spark, [1.0, 2.0]), ["x"]).first()
    assert two.skew is None


def test_histogram_last_bin_closed_and_constant_column(spark):
    h = stats.histogram(one_col(spark, [0.0, 0.5, 1.0]), ["x"], bins=2).orderBy("bin").collect()
    assert [r.n for r in h] == [1, 2]
    c = stats.histogram(one_col(spark, [3.0, 3.0]), ["x"], bins=2).orderBy("bin").collect()
    assert c[0].lo == 2.5 and c[-1].hi == 3.5 and sum(r.n for r in c) == 2


def test_correlation_pairwise_complete_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, None, 1.0), (4.0, 3.0, 1.0), (10.0, 9.0, 1.0),
                                (None, 7.0, 1.0)], "a double, b double, c double")
    r = {(x.a, x.b): x.r for x in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")] == pytest.approx(0.979864, rel=1e-5) and r[("b", "a")] == r[("a", "b")]
    assert r[("a", "a")] == 1.0 and r[("a", "c")] is None and r[("c", "c")] is None


def test_cut_off(spark):
    df = spark.createDataFrame([("c",), ("a",), ("b",)], "person string")
    assert [r.person for r in order.cut_off(df, ["person"], 2).collect()] == ["a", "b"]
    assert sorted(r.person for r in order.cut_off(df, ["person"], -1).collect()) == ["a", "b"]
    assert order.cut_off(df, ["person"], 0).count() == 0


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 2500).select((F.col("id") * 7919 % 2503).alias("v")).repartition(6)
    ranked = order.global_rank(df, ["v"]).toPandas().sort_values("v")
    assert list(ranked["rank"]) == list(range(1, 2501))


def test_exact_quantiles_with_heavy_ties_match_brute_force(spark):
    import random

    import numpy as np

    from offerlens.operators.quantiles import exact_quantiles
    rnd = random.Random(7)
    # one value holds a third of the rows, as a filled median would
    vals = [rnd.uniform(0, 100) for _ in range(4000)] + [37.5] * 2000 + [None] * 50
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    probs = [0.0, 0.01, 0.3, 0.5, 0.99, 1.0]
    got = exact_quantiles(df, {"x": F.col("x")}, probs)
    clean = np.array([v for v in vals if v is not None])
    for p in probs:
        assert got[("x", p)] == pytest.approx(float(np.quantile(clean, p)), rel=1e-12)
    assert exact_quantiles(df.where("x IS NULL"), {"x": F.col("x")}, [0.5])[("x", 0.5)] is None


@pytest.mark.parametrize("size,gaps", [(1, 0), (1, 5), (2, 1), (7, 3), (8, 3), (50, 200), (301, 40), (300, 41)])
def test_quantiles_of_a_column_filled_with_its_median(spark, size, gaps):
    import random

    import numpy as np

    from offerlens.operators.quantiles import median_and_filled_quantiles
    rnd = random.Random(size)
    vals = [float(rnd.randint(0, size)) for _ in range(size)]
    df = spark.createDataFrame([(v,) for v in [*vals, *[None] * gaps]], "income double")
    probs = [0.0, 0.01, 0.3, 0.5, 0.7, 0.99, 1.0]
    median, found = median_and_filled_quantiles(df, probs)
    assert median == np.median(vals)
    assert found == pytest.approx(np.quantile(vals + [median] * gaps, probs).tolist(), rel=1e-12)
    assert median_and_filled_quantiles(df.where("income is null"), probs) == (None, [None] * 7)


def test_exact_quantiles_over_many_ranges(spark):
    import random

    import numpy as np

    from offerlens.operators.quantiles import exact_quantiles
    rnd = random.Random(11)
    vals = [rnd.gauss(0, 1) for _ in range(3000)] + [0.25] * 1000
    df = spark.createDataFrame([(v, -v if v > 0 else None) for v in vals], "x double, y double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    got, extra = exact_quantiles(df, {"x": F.col("x"), "y": F.col("y")}, [0.01, 0.5, 0.9], extra=[F.max("x").alias("hi")])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for p in (0.01, 0.5, 0.9):
        assert got["x", p] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12)
        assert got["y", p] == pytest.approx(float(np.quantile([-v for v in vals if v > 0], p)), rel=1e-12)
    assert extra["hi"] == max(vals)


def test_cut_off_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(order, "ROWS_PER_RANGE", 300)
    rows = sorted((str(k * 7 % 3001), k) for k in range(3000))
    df = spark.createDataFrame(rows, "person string, profile_row_id long").repartition(5)
    for n in (1200, -700, 5000, -5000):
        assert sorted(tuple(r) for r in order.cut_off(df, ["person", "profile_row_id"], n).collect()) == rows[:n]
