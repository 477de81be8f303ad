"""Customer segments and the forecast of completed offers."""

import numpy as np

from offerlens.plans.features import FEATURES, KEYS, customer_features
from offerlens.plans.forecast import CUT_OFF, forecast_features, forecast_offer_completion
from offerlens.plans.recommend import _receipts, recommend_offers_from
from offerlens.session import output_dir
from offerlens.sources.tables import read_tables
from pyspark.sql import functions as F


def test_forecast_beats_the_share_and_never_looks_ahead(spark, folder):
    got = forecast_offer_completion(spark, folder).toPandas()
    assert got.probability.between(0, 1).all() and not got.duplicated(KEYS).any()
    share = got[got.split == "train"].completed.mean()
    rest = got[got.split != "train"]
    loss = lambda p: -(rest.completed * np.log(p) + (1 - rest.completed) * np.log(1 - p)).mean()
    assert loss(rest.probability.clip(1e-9, 1 - 1e-9)) < loss(share) + 0.01
    profile, portfolio, transcript = read_tables(spark, folder, "profile", "portfolio", "transcript")
    features = forecast_features(profile, portfolio, transcript).drop("completed")
    cut = forecast_features(profile, portfolio, transcript.where(F.col("time") < CUT_OFF)).drop("completed")
    assert features.count() == len(got) and features.exceptAll(cut).isEmpty()


def test_recommended_offers_are_the_likeliest(spark, folder):
    tables = read_tables(spark, folder, "profile", "portfolio", "transcript")
    out = output_dir(spark, "recommendations")
    got = recommend_offers_from(*tables, out).toPandas().sort_values(["person", "rank"])
    every = recommend_offers_from(*tables, output_dir(spark, "recommendations"), each=100).toPandas()
    people = tables[0].select("id").distinct().count()
    assert len(got) == 3 * people and not got.duplicated(["person", "offer_id"]).any() and got.probability.between(0, 1).all()
    best = every.sort_values(["person", "probability"], ascending=[True, False]).groupby("person").head(3)
    assert np.allclose(best.probability, got.probability)
    held_out = spark.read.parquet(f"{out}/held_out").first()
    assert held_out.receipts > 0 and held_out.cross_entropy < held_out.by_offer_share + 0.01
    print(held_out)


def test_a_busy_account_is_no_burden(spark):
    """A made-up shared account gets each of nine offers every hour; no receipt may carry the others along."""
    profile = spark.range(20).select(F.col("id").alias("row_id"), F.lit("F").alias("gender"), F.lit("40").alias("age"), F.format_string("p%031d", "id").alias("id"),
                                     F.lit("20170101").alias("became_member_on"), (F.col("id") * 1000 + 50000).cast("double").alias("income"))
    portfolio = spark.range(9).select(F.format_string("o%031d", "id").alias("id"), F.lit("bogo").alias("offer_type"))
    sent = spark.range(9 * 720).select("id", F.lit(0).alias("who"), (F.col("id") / 9).cast("int").alias("time"))
    sent = sent.union(spark.range(10_000, 10_180).select("id", (F.col("id") % 20).cast("int"), F.lit(5)))
    offer = F.format_string("{'offer id': 'o%031d'}", F.col("id") % 9)
    transcript = sent.select(F.col("id").alias("row_id"), F.format_string("p%031d", "who").alias("person"), F.lit("offer received").alias("event"), offer.alias("value"), "time")
    done = transcript.where("row_id % 2 = 0").withColumn("event", F.lit("offer completed")).withColumn("row_id", F.col("row_id") + 100_000)
    got = recommend_offers_from(profile, portfolio, transcript.union(done), output_dir(spark, "recommendations"))
    assert got.count() == 3 * 20


def test_history_counts_only_earlier_hours(spark):
    lists = "array<struct<offer_id:string,hour:int>>"
    rows = [("a", [("x", 1), ("x", 4), ("y", 4)], [("x", 2)], [("x", 4)], [(1, 500), (4, 100)]), ("b", [("y", 3)], None, None, None)]
    customers = spark.createDataFrame(rows, f"person string, received {lists}, viewed {lists}, completed {lists}, spend array<struct<hour:int,cents:bigint>>")
    got = {(r.person, r.offer_id, round(np.expm1(r.spend_rate), 6)): (r.completion_rate, r.view_rate, r.success) for r in _receipts(customers).collect()}
    spent = round(500 * 0.24 / 28, 6)
    assert got == {("a", "x", 0.0): (0.5, 0.5, 1.0), ("a", "x", spent): (1 / 3, 2 / 3, 1.0), ("a", "y", spent): (1 / 3, 2 / 3, 0.0), ("b", "y", 0.0): (0.5, 0.5, 0.0)}
