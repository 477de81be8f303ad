"""Writers. Every job that writes returns the table read back from storage,
so later stages start from the written data rather than from the lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the storage's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table at ``path`` was written to its end; a stopped write leaves no completion marker."""
    return path_exists(spark, f"{path}/_SUCCESS")


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A written Parquet table with the columns ``schema``; empty as long as no write to ``path`` has finished."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the written table."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    reader = df.sparkSession.read.schema(df.schema)  # an empty table has no files to tell its columns
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(path)


def write_splits(df: DataFrame, path: str, columns: list[str], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Overwrite the train, test and eval tables under ``path/split=<name>``.

    Writes one table partitioned by ``split`` with the given columns, so each
    split is a folder a later job can read on its own.
    """
    out = write_table(df.select(*columns, "split"), path, partition_by=["split"], fmt=fmt)
    return {name: out.where(out.split == name).drop("split") for name in ("train", "test", "eval")}


def write_predictions(df: DataFrame, path: str) -> DataFrame:
    """Save keyed 0/1 predictions."""
    return write_table(df, path)


def write_evaluation(report: DataFrame, path: str, confusion: DataFrame | None = None) -> dict[str, DataFrame]:
    """Save the class report and, when given, the confusion matrix as tables; the report comes last."""
    out = {}
    if confusion is not None:
        out["confusion"] = write_table(confusion.coalesce(1), f"{path}/confusion")
    out["class_report"] = write_table(report.coalesce(1), f"{path}/class_report")
    return out
