"""Concatenate and cut: all documents form one long run of tokens, which is cut into windows of equal length.

The first pass encodes the documents and adds up the tokens of each partition. Sums over these totals give every
partition its place in the whole run, and the second pass cuts each document where the windows end, with Spark's own functions. Only
the last window can need padding, and no token moves between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxsurv.llm.bpe import encode_text, encoding
from toxsurv.llm.common import saved, text_slices

# Texts that travel to Python at a time, and the bytes of text encoded at a time: both bound an executor's memory.
TEXT_ROWS = 200
SLICE_BYTES = 500_000


def _encode(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(path)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch, max_bytes=SLICE_BYTES):
                ids = [np.array([*encode_text(tokens, text.as_py() or ""), end_id], "<u4").tobytes() for text in rows.column("text")]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                yield pa.RecordBatch.from_pydict({
                    "row_id": rows.column("row_id"), "part": pa.array(np.full(len(ids), part, np.int32)),
                    "before": pa.array(before + np.cumsum(sizes) - sizes), "doc_tokens": pa.array(sizes),
                    "ids": pa.array(ids, pa.binary())})
                before += int(sizes.sum())
    return run


def _cut(placed: DataFrame, window: int) -> DataFrame:
    """One row for each piece of the documents in ``placed``, whose ``first`` is a document's place in the whole run."""
    windows = F.expr(f"explode(sequence(first div {window}, (first + doc_tokens - 1) div {window}))")
    start = F.greatest(F.col("sequence_id") * window - F.col("first"), F.lit(0).cast("long"))
    offset = F.col("first") + start - F.col("sequence_id") * window
    length = F.least(window - offset, F.col("doc_tokens") - start)
    ids = F.substring("ids", (4 * start + 1).cast("int"), (4 * length).cast("int"))
    return placed.withColumn("sequence_id", windows).select(
        "row_id", start.alias("start"), length.alias("length"), ids.alias("ids"), "doc_tokens", "sequence_id", offset.alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack whole documents into sequences of ``window`` tokens: one row for each piece of a document.

    Returns the document's id, ``start`` (its tokens before the piece), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` there. ``tokenizer`` is a rank or tokenizer file that every
    executor can read; ``end_id`` closes each document. A null text is empty and gives only the closing id. Repeated
    rows are packed as they are; other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("text"))
    kind = texts.schema["row_id"].dataType.simpleString()
    encoded = saved(texts.mapInArrow(_encode(tokenizer, end_id),
                                     f"row_id {kind}, part int, before long, doc_tokens long, ids binary"), TEXT_ROWS)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition, so the single ordered sum and the broadcast stay small at any size of the corpus.
    places = (encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
              .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("partition_start")))
    placed = encoded.join(F.broadcast(places), "part").select(
        "row_id", "doc_tokens", (F.col("partition_start") + F.col("before")).alias("first"), "ids")
    return _cut(placed, window).withColumnRenamed("row_id", id_col)
