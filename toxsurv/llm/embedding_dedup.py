"""Near-duplicate vectors by Euclidean p-stable hashing, confirmed by their exact cosine.

Vectors are scaled to length 1, so that a cosine of 0.9 is a distance of 0.447. Each hash table projects them on
random directions and cuts the projections into steps; near vectors fall into the same steps in at least one table
with a known probability. All pairs within a bucket are compared exactly, large buckets in blocks on several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxsurv.llm.common import connected_components, saved
from toxsurv.llm.vectors import unit, vector_matrix

STEP = 2.0
BLOCK = 1000
# Projections are computed on whole numbers, so that their sums are exact and a vector gets the same keys anywhere.
_SCALE = float(1 << 20)


def same_step(distance: float) -> float:
    """Probability that two vectors at ``distance`` fall into the same step of one random projection."""
    r = STEP / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


@dataclass(frozen=True)
class HashTables:
    projections: int  # for each table
    tables: int
    seed: int = 7

    @staticmethod
    def for_rows(rows: int, cosine: float, missed: float = 0.005) -> HashTables:
        """Enough projections that unrelated vectors share a bucket with about 30 others, whatever the number of rows,
        and enough tables to find a pair at exactly ``cosine`` with probability 1 - ``missed``."""
        k = max(1, round(math.log(max(rows, 60) / 30) / -math.log(same_step(math.sqrt(2)))))
        near = same_step(math.sqrt(2 - 2 * cosine)) ** k
        return HashTables(k, math.ceil(math.log(missed) / math.log(1 - near)) if near < 1 else 1)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket of each unit vector in each table."""
        random = np.random.default_rng(self.seed)
        directions = np.rint(random.standard_normal((vectors.shape[1], self.projections * self.tables)) * _SCALE)
        offsets = np.rint(random.random(self.projections * self.tables) * STEP * _SCALE * _SCALE)
        steps = np.floor((np.rint(vectors * _SCALE) @ directions + offsets) / (STEP * _SCALE * _SCALE))
        steps = steps.astype(np.int64).reshape(len(vectors), self.tables, self.projections)
        weights = random.integers(1, 1 << 62, self.projections) | 1
        return (steps * weights).sum(2)


def _hashed(tables: HashTables):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, rows = vector_matrix(batch.column("vector"))
            vectors = unit(matrix) if len(rows) else matrix
            found = pa.array(rows, pa.int64())
            keys = tables.keys(vectors) if len(rows) else np.zeros((0, 0), np.int64)
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row").take(found), "unit": pa.array([v.tobytes() for v in vectors], pa.binary()),
                "keys": pa.array(list(keys), pa.list_(pa.int64()))})
    return run


def _spanning(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the smallest row that it can reach."""
    label = np.arange(len(linked))
    while True:
        lowest = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(1))
        lowest = lowest[lowest]
        if (lowest == label).all():
            return label
        label = lowest


def _compare(tables: HashTables, cosine: float):
    """Links within each cell: (row, other) that connect its linked rows, and (row, null, links) counts.

    A pair that meets in several tables is counted in the first of them only.
    """
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("table", "ascending"), ("key", "ascending"), ("left", "ascending"), ("right", "ascending")])
        cells = np.stack([group.column(c).to_numpy() for c in ("table", "key", "left", "right")])
        rows, side = group.column("row").to_numpy(), group.column("block").to_numpy()
        vectors = np.frombuffer(b"".join(group.column("unit").to_pylist()), np.float64).reshape(len(rows), -1)
        keys = tables.keys(vectors)
        cuts = np.flatnonzero(np.concatenate([[True], (cells[:, 1:] != cells[:, :-1]).any(0), [True]]))
        ties, counts = [], []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end - start < 2:
                continue
            x, key, own, block = vectors[start:end], keys[start:end], rows[start:end], side[start:end]
            linked = x @ x.T >= cosine
            np.fill_diagonal(linked, False)
            left, right = cells[2, start], cells[3, start]
            if left != right:  # two blocks of one bucket: only pairs between them
                linked &= block[:, None] != block[None, :]
            if not linked.any():
                continue
            label = _spanning(linked)
            tied = np.flatnonzero(label != np.arange(len(label)))
            ties.append((own[tied], own[label[tied]]))
            for earlier in range(cells[0, start]):
                linked &= key[:, None, earlier] != key[None, :, earlier]
            links = linked.sum(1)
            counts.append((own[links > 0], links[links > 0]))
        a = [t[0] for t in ties] + [c[0] for c in counts]
        n_ties = sum(len(t[0]) for t in ties)
        n_counts = sum(len(c[0]) for c in counts)
        b = np.concatenate([np.zeros(0, np.int64), *(t[1] for t in ties), np.zeros(n_counts, np.int64)])
        n = np.concatenate([np.zeros(n_ties, np.int64), *(c[1] for c in counts)])
        return pa.table({"a": pa.array(np.concatenate([np.zeros(0, np.int64), *a]), pa.int64()),
                         "b": pa.array(b, pa.int64()), "links": pa.array(n, pa.int64())})
    return run


def embedding_groups(embeddings: DataFrame, cosine: float = 0.9, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """Groups of vectors that links of at least ``cosine`` connect: (id, n_links, component_id, kept).

    ``n_links`` counts the vectors linked directly, ``component_id`` is the smallest id of the group and ``kept`` marks
    the row that has it. Vectors that are null, all zero or hold a null or non-finite component stay alone. One row per
    input row, repeated rows included, which link with each other; other columns are not read.
    """
    rows = saved(embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                                   F.monotonically_increasing_id().alias("row")))
    tables = HashTables.for_rows(rows.count(), cosine)
    hashed = saved(rows.select("row", "vector").mapInArrow(_hashed(tables), "row long, unit binary, keys array<long>"))
    entries = hashed.select("row", "unit", F.posexplode("keys").alias("table", "key"))
    sizes = hashed.select(F.posexplode("keys").alias("table", "key")).groupBy("table", "key").count()
    total = hashed.count() * tables.tables
    # At most 100,000 buckets are larger than this limit, so their list is small enough to broadcast.
    block = max(BLOCK, total // 100_000)
    large = saved(sizes.where(F.col("count") > block).select("table", "key", F.ceil(F.col("count") / block).alias("blocks")))
    entries = entries.join(F.broadcast(large), ["table", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    entries = entries.withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")))
    cells = entries.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "row", "unit", "table", "key", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    # A group holds several thousand rows of many small cells, which saves starting one for each.
    group = F.pmod(F.xxhash64("table", "key", "left", "right"), F.lit(total // 4000 + 1)).alias("group")
    found = saved(cells.groupBy(group).applyInArrow(_compare(tables, cosine), "a long, b long, links long"))
    counts = found.where("links > 0").groupBy(F.col("a").alias("row")).agg(F.sum("links").alias("n_links"))
    roots = connected_components(found.where("links = 0").select("a", "b")).withColumnRenamed("node", "row")
    labelled = saved(rows.select("id", "row").join(counts, "row", "left").join(roots, "row", "left"))
    grouped = labelled.where("root is not null")
    names = saved(grouped.groupBy("root").agg(F.min("id").alias("component_id")))
    out = grouped.join(names, "root").select("id", "n_links", "component_id").unionByName(
        labelled.where("root is null").select("id", "n_links", F.col("id").alias("component_id")))
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), "component_id",
                      F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
