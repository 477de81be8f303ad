"""Input tables: declared schemas and readers for Parquet and indexed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("became_member_on", T.IntegerType()),
    T.StructField("income", T.DoubleType()),
])

PORTFOLIO_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("reward", T.IntegerType()),
    T.StructField("channels", T.StringType()),
    T.StructField("difficulty", T.IntegerType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("offer_type", T.StringType()),
    T.StructField("id", T.StringType()),
])

TRANSCRIPT_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("person", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("time", T.IntegerType()),
])

DELIVERIES_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("receipt_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("opened_at", T.IntegerType()),
])

OFFER_SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("person", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("logit", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

SCORE_HISTORY_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("person", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("logit", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

SCHEMAS = {
    "profile": PROFILE_SCHEMA,
    "portfolio": PORTFOLIO_SCHEMA,
    "transcript": TRANSCRIPT_SCHEMA,
    "deliveries": DELIVERIES_SCHEMA,
    "offer_scores": OFFER_SCORES_SCHEMA,
    "score_history": SCORE_HISTORY_SCHEMA,
}

# Text that pandas' CSV reader treats as missing by default.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                  "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, folder, n) for n in names)


def read_indexed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV with a header, quoted fields and a leading row-index column.

    The first field of ``schema`` names the index column (``row_id``); the header
    cell above it may be empty. Columns are bound by position. A field that is
    empty or exactly a missing-value token is null, quoted or not. An integer
    may be written with a zero fraction (``20170715.0``), as it is when its
    column has gaps; other text in a number column fails the job. Quoted text
    may hold line breaks, so one file is read by one task: give a large table
    as a folder of files.
    """
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", True).option("mode", "FAILFAST")
           .schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
           .csv(path))
    cols = []
    for field in schema.fields:
        c = F.when(~F.col(field.name).isin(MISSING_TOKENS), F.col(field.name))
        if isinstance(field.dataType, T.IntegralType):
            c = F.regexp_replace(c, r"[.]0+$", "")
        if not isinstance(field.dataType, T.StringType):
            read = c.try_cast(field.dataType)
            refused = F.raise_error(F.concat(F.lit(f"not a value of {field.name}: "), c)).cast(field.dataType)
            c = F.when(c.isNotNull() & read.isNull(), refused).otherwise(read)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def read_feature_table(spark: SparkSession, path: str, columns: list[str], fmt: str = "parquet") -> DataFrame:
    """Read a prepared numeric split (no index column) with every column as double."""
    schema = T.StructType([T.StructField(c, T.StringType() if c == "person" else (
        T.LongType() if c == "profile_row_id" else T.DoubleType())) for c in columns])
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.parquet(path)
