"""Read the study tables from a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VISITS = "ed_visits"
DISPENSINGS = "dispensings"
AREA_LOOKUP = "area_lookup"
DISCHARGES = "hospital_discharges"
CONTACTS = "outpatient_contacts"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VISITS)


def read_dispensings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DISPENSINGS)


def read_area_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lookup with its position in table order (file, then row within the file)."""
    df = read_table(spark, data_dir, AREA_LOOKUP)
    return df.withColumn(
        "_table_order", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    )
