"""Who will complete an offer: a model of customers' behaviour up to a cut-off hour."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators.metrics import class_report
from offerlens.operators.model import drop_constant_columns, persist_model
from offerlens.operators.order import split_rows
from offerlens.plans.features import FEATURES, KEYS, LABEL, unscaled_customer_rows
from offerlens.session import output_dir
from offerlens.sources.sinks import write_evaluation, write_table
from offerlens.sources.tables import read_tables

CUT_OFF = 480
BEFORE = "completed_before"


def forecast_features(profile: DataFrame, portfolio: DataFrame, transcript: DataFrame, cut_off: int = CUT_OFF, seed: int = 67) -> DataFrame:
    """Customers with events before hour ``cut_off``, described by those events alone, and whether they complete an offer later.

    A missing membership date counts as the mean one, marked by ``undated``.
    """
    past = unscaled_customer_rows(profile, portfolio, transcript.where(F.col("time") < cut_off), seed, dated_only=False)
    later = transcript.where((F.col("time") >= cut_off) & (F.col("event") == "offer completed") & F.col("person").isNotNull())
    rows = past.withColumnRenamed(LABEL, BEFORE).join(later.select("person").distinct().withColumn(LABEL, F.lit(1.0)), "person", "left")
    day = F.col("became_member_on")
    mean_day = past.agg(F.coalesce(F.avg(day), F.lit(0.0))).first()[0]
    return rows.select(*KEYS, *[F.coalesce(c, F.lit(mean_day if c == "became_member_on" else 0.0)).alias(c) for c in FEATURES], BEFORE,
                       day.isNull().cast("double").alias("undated"), F.coalesce(LABEL, F.lit(0.0)).alias(LABEL))


def forecast_offer_completion_from(profile: DataFrame, portfolio: DataFrame, transcript: DataFrame, out: str, seed: int = 67) -> DataFrame:
    """Each customer row's chance of completing an offer after the cut-off, by a logistic regression on the train split.

    Writes the features with their splits, the model with its input columns,
    and the class report on the eval split to folders under ``out``.
    """
    features = forecast_features(profile, portfolio, transcript, seed=seed)
    rows = write_table(split_rows(features, KEYS, seed=seed), f"{out}/features")
    train = rows.where("split = 'train'")
    columns = drop_constant_columns(train, [*FEATURES, BEFORE, "undated"])
    if not columns:  # too few customers to learn from: the label's share is the best guess
        share = train.agg(F.coalesce(F.avg(LABEL), F.lit(0.5))).first()[0]
        return rows.select(*KEYS, "split", LABEL, F.lit(share).alias("probability"))
    steps = [VectorAssembler(inputCols=columns, outputCol="features"),
             LogisticRegression(labelCol=LABEL, featuresCol="features", regParam=0.01, family="binomial")]
    model = Pipeline(stages=steps).fit(train)
    persist_model(model, f"{out}/model")
    scored = model.transform(rows).select(*KEYS, "split", LABEL, vector_to_array("probability")[1].alias("probability"), "prediction")
    write_evaluation(class_report(scored.where("split = 'eval'")), f"{out}/report")
    return scored.drop("prediction")


def forecast_offer_completion(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_offer_completion_from(*read_tables(spark, folder, "profile", "portfolio", "transcript"), output_dir(spark, "forecast"))
