"""Helpers shared by the corpus jobs: saved intermediate tables, connected components and Arrow columns."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxsurv.session import checkpoint_dir


ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
MARKS = 1 << 25  # bits of the bitmap that tells which rows a join needs
MARKS_A_ROW = 1 << 15


def saved(df: DataFrame, arrow_rows: int | None = None) -> DataFrame:
    """``df`` computed once and kept as a table in the shared checkpoint folder, so a lost executor loses none of it.

    Unlike a checkpoint, the table tells Spark its true size, which later joins are planned by. ``arrow_rows`` limits the
    rows that travel to Python at a time while it is computed, to save memory with long texts.
    """
    spark, folder = df.sparkSession, f"{checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    usual = spark.conf.get(ARROW_ROWS)
    try:
        if arrow_rows:
            spark.conf.set(ARROW_ROWS, arrow_rows)
        df.write.parquet(folder)
    finally:
        spark.conf.set(ARROW_ROWS, usual)
    return spark.read.schema(df.schema).parquet(folder)


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 4_000_000,
                max_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most ``max_rows`` rows and about ``max_bytes`` of text, to bound the memory in use.

    A row is never cut: a longer text comes alone.
    """
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
    total = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
        end = min(end, start + max_rows)
        yield batch.slice(start, end - start)
        start = end


def short_runs(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts of a column in runs small enough for work that needs many times their size in memory."""
    for part in text_slices(pa.record_batch([texts], names=["text"]), max_bytes=250_000, max_rows=100):
        yield part.column("text").to_pylist()


def split_by_hash(rows: DataFrame, hashed: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two parts of ``rows``: those whose 64-bit hash may be in the single column of ``hashes``, and those where it is not.

    A join on the first part then moves few rows that have no partner, however long they are. The bitmap that tells the
    parts apart takes 4 MB at most; with more hashes than it has room for, the first part only gets larger.
    """
    group, mark = f"_{uuid.uuid4().hex}", f"_{uuid.uuid4().hex}"

    def place(value: Column) -> Column:
        return F.pmod(value, F.lit(MARKS))

    bits = hashes.toDF("hash").select(place(F.col("hash")).alias("place"))
    bits = F.broadcast(bits.groupBy(F.floor(F.col("place") / MARKS_A_ROW).alias(group)).agg(
        F.bitmap_construct_agg(F.col("place") % MARKS_A_ROW).alias(mark)))
    at = place(hashed) % MARKS_A_ROW
    byte = F.conv(F.hex(F.substring(mark, (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    marked = (rows.withColumn(group, F.floor(place(hashed) / MARKS_A_ROW)).join(bits, group, "left")
              .withColumn(mark, found).drop(group))
    return marked.where(F.col(mark)).drop(mark), marked.where(~F.col(mark)).drop(mark)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected ``edges`` (a, b) with the smallest node it can reach: (node, root).

    Alternates two rewirings until the edges stop changing: first every larger neighbour of a node is tied to the
    smallest neighbour, then every smaller one. Both only need a minimum per node, combined before the shuffle,
    and a join that splits hot nodes, so a hub never gathers its neighbours in one task. The number of passes
    grows with the logarithm of the longest chain.
    """
    current = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = saved(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))
        large = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        large = saved(large)
        lowest = saved(large.groupBy("a").agg(F.min("b").alias("low")))
        small = large.join(lowest, "a")
        current = saved(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .unionByName(small.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
