"""Tables that readers see whole: written first, published last.

A published table is a folder with two sub-folders. ``data`` holds what each run wrote, every run in a folder of its own.
``versions`` holds one small record for each publication, which names the runs that make up the table from then on.
Readers follow the newest record. A run that stops before its record is written leaves the last published table in force,
and a rerun replaces what readers see. A table can consist of several deliveries, each replaced on its own. Nothing is
deleted: readers of an earlier version keep it, and runs that no record names can be removed once nobody reads them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from toxsurv.sources.staging import write_partitioned, write_table

WHOLE = "all"
_RUN = "_run"
_RECORD = "version long, published timestamp, deliveries map<string,string>, schema string"


def _latest(spark: SparkSession, table: str):
    """The newest record of a table, or none if it was never published."""
    try:
        records = spark.read.schema(_RECORD).parquet(f"{table}/versions")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return records.orderBy(F.desc("version"), F.desc("published")).first()


def is_published(spark: SparkSession, table: str) -> bool:
    return _latest(spark, table) is not None


def _read(spark: SparkSession, table: str, record) -> DataFrame:
    schema = StructType.fromJson(json.loads(record["schema"]))
    runs = [f"{table}/data/{_RUN}={run}" for run in sorted(record["deliveries"].values())]
    reader = spark.read.schema(StructType(schema.fields).add(_RUN, "string")).option("basePath", f"{table}/data")
    return reader.parquet(*runs).select(*schema.names)


def publish(df: DataFrame, table: str, partition_cols: Sequence[str] = (), delivery: str = WHOLE) -> DataFrame:
    """Write ``df`` as one delivery of ``table``, publish it, and return the table as published.

    Takes the place of an earlier delivery of the same name; the others stay. All deliveries must have the same columns.
    Filters on ``partition_cols`` only read the partitions they need.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    before = _latest(spark, table)
    schema = df.schema
    if before is not None and len(set(before["deliveries"]) - {delivery}) and StructType.fromJson(
            json.loads(before["schema"])).simpleString() != schema.simpleString():
        raise ValueError(f"the columns of {delivery} differ from those of the other deliveries of {table}")
    path = f"{table}/data/{_RUN}={run}"
    if partition_cols:
        write_partitioned(df, path, list(partition_cols))
    else:
        write_table(df, path)
    deliveries = {**(before["deliveries"] if before is not None else {}), delivery: run}
    record = spark.range(0, 1, 1, 1).select(
        F.lit((before["version"] if before is not None else 0) + 1).cast("long").alias("version"),
        F.current_timestamp().alias("published"),
        F.create_map(*[F.lit(x) for pair in sorted(deliveries.items()) for x in pair]).alias("deliveries"),
        F.lit(schema.json()).alias("schema"))
    record.write.mode("append").parquet(f"{table}/versions")
    return _read(spark, table, {"schema": schema.json(), "deliveries": deliveries})


def published(spark: SparkSession, table: str) -> DataFrame:
    """The table as last published; later publications don't change what this DataFrame reads."""
    record = _latest(spark, table)
    if record is None:
        raise FileNotFoundError(f"{table} was never published")
    return _read(spark, table, record)
