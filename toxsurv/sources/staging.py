"""Writers for processed and result tables.

Every writer replaces what it writes, so a rerun after a failure leaves no duplicates: whole tables are
overwritten, and partitioned tables replace only the partitions present in the new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write (replacing) a table; CSV gets a header row."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> str:
    """Write partitioned Parquet, replacing only the partitions that ``df`` holds.

    Rows are first rebalanced by the partition columns: adaptive execution cuts a large value (a year
    holding a third of the rows) into pieces of the advisory partition size and merges small ones, so
    each file holds one partition value and files stay near that size, instead of every task writing a
    small file for each value it happens to hold.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))
    return path


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
