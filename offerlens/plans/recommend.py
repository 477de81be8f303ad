"""The offers that each customer would most likely complete if sent next."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.operators.metrics import bce
from offerlens.operators.model import persist_model
from offerlens.plans.campaign import LAST_HOUR, hourly_spend, offer_hours
from offerlens.plans.events import any_offer_key
from offerlens.plans.profiles import GENDER_FLAGS, cleaned_profile_values
from offerlens.session import checkpointed, output_dir
from offerlens.sources.sinks import write_table
from offerlens.sources.tables import read_tables

OFFERS_EACH = 3
PENALTY = 0.1  # on squared coefficients of scaled inputs
OFFER_EVENTS = ("received", "viewed", "completed")
HISTORY = ["spend_rate", "completion_rate", "view_rate"]
TRAITS = ["age", "income", "member_day", *GENDER_FLAGS]


def _known_customers(profile: DataFrame, transcript: DataFrame) -> DataFrame:
    """Everyone in the profiles or the log, with their traits and the hours of their offers and purchases.

    Of repeated profiles the first counts. Missing traits are 0, and ``known`` is 0 for customers without a profile.
    """
    record = F.min_by(F.struct(*TRAITS), "row_id")
    people = cleaned_profile_values(profile).where(F.col("id").isNotNull()).groupBy(F.col("id").alias("person")).agg(record.alias("r"))
    people = people.select("person", "r.*", F.lit(1.0).alias("known"))
    for event in OFFER_EVENTS:
        people = people.join(offer_hours(transcript, f"offer {event}", any_offer_key()).withColumnRenamed("hours", event), "person", "full")
    return people.join(hourly_spend(transcript), "person", "full").fillna(0.0, [*TRAITS, "known"])


def _history(hour: Column) -> list[Column]:
    """What was known of a customer before ``hour``, from their sums until then: spend a day and shares of offers completed and viewed."""
    rates = [F.log1p(F.greatest("cents", F.lit(0)) * 0.24 / (hour + 24)),
             (F.col("completed") + 1) / (F.col("received") + 2), (F.col("viewed") + 1) / (F.col("received") + 2)]
    return [rate.cast("double").alias(name) for rate, name in zip(rates, HISTORY)]


def _until_last_hour() -> list[Column]:
    """A customer's sums over the whole campaign, from their lists."""
    seen = {c: F.filter(c, lambda x: x.hour <= LAST_HOUR) for c in (*OFFER_EVENTS, "spend")}
    cents = F.aggregate(seen["spend"], F.lit(0).cast("long"), lambda total, x: total + F.coalesce(x.cents, F.lit(0)))
    return [*[F.coalesce(F.array_size(seen[c]), F.lit(0)).alias(c) for c in OFFER_EVENTS], F.coalesce(cents, F.lit(0)).alias("cents")]


def _receipts(customers: DataFrame) -> DataFrame:
    """Each received offer with its customer's sums from before that hour, and whether they completed it at that hour or later.

    Lists are taken apart into short rows first: a busy shared account has
    thousands of receipts, and none of them should carry its lists along.
    """
    rows = [customers.select("person", F.inline(kind)).withColumn(kind, F.lit(1)) for kind in OFFER_EVENTS]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*rows, customers.select("person", F.inline("spend"))])
    earlier = Window.partitionBy("person").orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("completed") == 1, F.col("hour"))).over(Window.partitionBy("person", "offer_id"))
    sums = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in (*OFFER_EVENTS, "cents")]
    return (rows.repartition("person").select("person", "offer_id", "hour", (F.col("received") == 1).alias("sent"), last.alias("last"), *sums).where("sent")
            .select("person", "offer_id", *_history(F.col("hour")), F.coalesce(F.col("last") >= F.col("hour"), F.lit(False)).cast("double").alias("success")))


def recommend_offers_from(profile: DataFrame, portfolio: DataFrame, transcript: DataFrame, out: str, each: int = OFFERS_EACH, penalty: float = PENALTY) -> DataFrame:
    """The ``each`` likeliest offers of every customer with a profile; informational ones have nothing to complete.

    A logistic regression learns from past receipts whether the customer
    completed that offer afterwards, by offer, traits, what they had done
    before, and every product of offer and customer. A fifth of the customers
    are kept out of training: the mean cross-entropy over their receipts, also
    that of guessing each offer's share, is written to ``out/held_out``, and
    the model to ``out/model``. The catalogue should be small, as every offer has a coefficient for
    each trait.
    """
    catalogue = [r.id for r in portfolio.where("offer_type != 'informational'").select("id").distinct().orderBy("id").collect()]
    customers = checkpointed(_known_customers(profile, transcript))
    traits = customers.select("person", *TRAITS, "known")
    receipts = checkpointed(_receipts(customers).where(F.col("offer_id").isin(catalogue)).join(traits, "person"))
    following = (customers.where("known = 1").select("person", *TRAITS, "known", *_until_last_hour())
                 .select("person", *TRAITS, "known", *_history(F.lit(LAST_HOUR + 1)))
                 .withColumn("offer_id", F.explode(F.lit(catalogue).cast("array<string>"))))
    held_out = F.pmod(F.xxhash64("person"), F.lit(5)) == 0
    train = receipts.where(~held_out)

    def with_offer(df: DataFrame) -> DataFrame:
        return df.select("*", *[(F.col("offer_id") == offer).cast("double").alias(f"offer_{k}") for k, offer in enumerate(catalogue)])

    if train.isEmpty():  # nothing to learn from
        scored = following.withColumn("probability", F.lit(0.5))
    else:
        steps = [VectorAssembler(inputCols=[f"offer_{k}" for k in range(len(catalogue))], outputCol="offer"),
                 VectorAssembler(inputCols=[*TRAITS, "known", *HISTORY], outputCol="customer"),
                 Interaction(inputCols=["offer", "customer"], outputCol="both"),
                 VectorAssembler(inputCols=["offer", "customer", "both"], outputCol="features"),
                 LogisticRegression(labelCol="success", regParam=penalty, family="binomial")]
        model = Pipeline(stages=steps).fit(with_offer(train))
        persist_model(model, f"{out}/model")
        chance = vector_to_array("probability")[1]
        shares = train.groupBy("offer_id").agg(((F.sum("success") + 0.5) / (F.count(F.lit(1)) + 1)).alias("share"))  # a row per offer
        raw = vector_to_array("rawPrediction")[1]
        rest = model.transform(with_offer(receipts.where(held_out))).join(F.broadcast(shares), "offer_id")
        write_table(rest.agg(F.count(F.lit(1)).alias("receipts"), F.avg(bce(raw, F.col("success"))).alias("cross_entropy"),
                             F.avg(bce(F.ln(F.col("share") / (1 - F.col("share"))), F.col("success"))).alias("by_offer_share")), f"{out}/held_out")
        scored = model.transform(with_offer(following)).select("person", "offer_id", chance.alias("probability"))
    # A customer has one row per offer of the catalogue here.
    rank = F.row_number().over(Window.partitionBy("person").orderBy(F.desc("probability"), "offer_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= each).select("person", "rank", "offer_id", "probability")


def recommend_offers(spark: SparkSession, folder: str) -> DataFrame:
    return recommend_offers_from(*read_tables(spark, folder, "profile", "portfolio", "transcript"), output_dir(spark, "recommendations"))
