"""Rendezvous sharding: every record goes to the shard that scores highest for its key.

The score of a shard depends only on the record's key, the shard's number and its weight. A new shard can therefore
only win records for itself, and a removed one only gives up its own: no record moves between the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toxsurv.llm.common import saved


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """Number of the shard (from 0) that wins ``key``; a shard gets records in proportion to its weight.

    Null keys share one shard.
    """
    def cost(shard: int, weight: float) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(even) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard"))

    options = [cost(i, w) for i, w in enumerate(weights) if w > 0]
    if not options:
        raise ValueError("at least one shard needs a weight above 0")
    return (F.least(*options) if len(options) > 1 else options[0]).getField("shard")


def with_slots(records: DataFrame, shard_col: str, slot_col: str = "slot") -> DataFrame:
    """Number the records of each shard from 0 without gaps.

    Two passes: the counts per saved partition and shard give each partition its first slot, then every partition
    numbers its own records. No shard is gathered in one task.
    """
    kept = saved(records.withColumns({"_block": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}))
    before = Window.partitionBy(shard_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (kept.groupBy(shard_col, "_block").agg(F.count("*").alias("_rows"))
              .select(shard_col, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first")))
    place = F.row_number().over(Window.partitionBy(shard_col, "_block").orderBy("_place")) - 1
    return (kept.withColumn(slot_col, place.cast("long")).join(firsts, [shard_col, "_block"])
            .withColumn(slot_col, F.col(slot_col) + F.col("_first")).drop("_block", "_place", "_first"))


def shard_documents(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Assign every document a shard and a slot: (id, size, text_crc32, shard, slot, grown_shard).

    ``size`` is the text's UTF-8 bytes plus 1, ``grown_shard`` the shard if one more of the mean weight is added. A
    null text counts as empty. Repeated rows each get a slot. Other columns are not read.
    """
    more = [*weights, sum(weights) / len(weights)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    return with_slots(docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col(id_col), weights).alias("shard"),
        rendezvous_shard(F.col(id_col), more).alias("grown_shard")), "shard")
