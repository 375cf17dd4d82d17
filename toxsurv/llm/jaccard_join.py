"""Exact similarity join of documents on the Jaccard distance between their five-word shingle sets.

Documents are compared with a few others and not with all, and yet no group is missed:

1. Documents with equal sets form a class, and one set stands for all of them.
2. A class is entered under the first quarter of its shingles in one global order. Two sets with a similarity of 0.8
   share at least a twentieth of theirs there, so classes that meet less often are left out. The order puts shingles
   that many documents share last, which keeps unrelated documents apart.
3. The classes under one shingle are a region. In a small region all pairs are candidates. In a large one every class
   is compared with one central class, the pivot. Those linked with the pivot are connected; two others can only be
   linked if they share enough of the shingles in which they differ from it. These are few, and mostly rare.

The links found have the same connected components as all links, without listing all pairs of a large group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toxsurv.llm.common import connected_components, saved, text_slices
from toxsurv.llm.shingles import mix, shingle_sets

SMALL = 4  # classes of a region that are compared with each other without a pivot
PROFILE_BITS = 1024  # at least
TEXT_ROWS = 2000  # texts that travel to Python at a time
SLOT_BITS = 22  # shingles that documents share are marked in a bitmap of this fixed size (512 KB)


def _class_id(shingles: np.ndarray) -> int:
    """One signed 64-bit id for a set of shingles."""
    total = mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _profile(shingles: np.ndarray) -> np.ndarray:
    """Parities of the shingles by their last bits; two sets differ in at least as many shingles as profiles in bits.

    Larger sets get longer profiles. Folding a profile in half gives the one of half the length.
    """
    bits = max(PROFILE_BITS, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its set size and class; also (slot, count) of shingles repeated between documents."""
    for batch in batches:
        repeats = []
        for part in text_slices(batch):
            sets = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_pydict({
                "row_id": part.column("row_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "class_id": pa.array([_class_id(s) if len(s) else None for s in sets], pa.int64()),
                "profile": pa.array([_profile(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                "slot": pa.nulls(len(sets), pa.int64()), "repeats": pa.nulls(len(sets), pa.int64())})
            every = np.sort(np.concatenate(sets)) if sets else np.zeros(0, np.uint64)
            values, counts = np.unique(every, return_counts=True)
            repeats.append((_slots(values[counts > 1]), counts[counts > 1]))
        slots = np.concatenate([s for s, _ in repeats]) if repeats else np.zeros(0, np.int64)
        if len(slots):
            found, place = np.unique(slots, return_inverse=True)
            sums = np.bincount(place, np.concatenate([c for _, c in repeats]))
            none = pa.nulls(len(found), pa.int64())
            yield pa.RecordBatch.from_pydict({
                "row_id": none, "n_shingles": none, "class_id": none, "profile": pa.nulls(len(found), pa.list_(pa.int64())),
                "slot": pa.array(found, pa.int64()), "repeats": pa.array(sums.astype(np.int64))})


def _shared_slots(counts: DataFrame) -> np.ndarray:
    """Bitmap of the slots whose shingles most documents share; at most an eighth of the slots is marked."""
    slots = counts.groupBy("slot").agg(F.sum("repeats").alias("repeats"))
    level = F.floor(F.log2("repeats")).alias("level")
    slots = saved(slots.select("slot", level))
    room, lowest = (1 << SLOT_BITS) // 8, 2
    for row in sorted(slots.groupBy("level").count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            lowest = max(lowest, row["level"] + 1)
            break
    marked = np.zeros(1 << SLOT_BITS, dtype=bool)
    marked[slots.where(F.col("level") >= lowest).select("slot").toArrow().column("slot").to_numpy()] = True
    return np.packbits(marked)


def _region_keys(shared_bits):
    """Enter each class under the first quarter of its shingles, those that many documents share last.

    A fifth would do to bring two linked classes together once; a twentieth more makes them meet ``least`` times.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = np.unpackbits(shared_bits.value).astype(bool)
        for batch in batches:
            for part in text_slices(batch):
                keys, classes, own, common, least = [], [], [], [], []
                for s in shingle_sets(part.column("text")):
                    if not len(s):
                        continue
                    flags = shared[_slots(s)]
                    alone = s[~flags]
                    take = len(s) // 5 + len(s) // 20 + 1
                    first = np.concatenate([alone[:take], s[flags][:max(0, take - len(alone))]])
                    keys.append(first)
                    classes.append(np.full(take, _class_id(s), np.int64))
                    own.append(np.full(take, len(alone), np.int32))
                    common.append(np.arange(take) >= len(alone))
                    least.append(np.full(take, -(-4 * len(s) // 5) // 20 + 1, np.int32))  # for the smallest linked set
                if keys:
                    yield pa.RecordBatch.from_pydict({
                        "region": pa.array(np.concatenate(keys).view(np.int64)), "class_id": pa.array(np.concatenate(classes)),
                        "own": pa.array(np.concatenate(own)), "common": pa.array(np.concatenate(common)),
                        "least": pa.array(np.concatenate(least))})
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            sets = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_pydict({
                "class_id": pa.array([_class_id(s) for s in sets], pa.int64()),
                "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})


def _regions(texts: DataFrame, shared_bits: np.ndarray) -> DataFrame:
    """Rows (region, class_id, own, least) of the regions, without classes that meet others too rarely to be linked."""
    bits = texts.sparkSession.sparkContext.broadcast(shared_bits)
    keys = texts.mapInArrow(_region_keys(bits), "region long, class_id long, own int, common boolean, least int")
    # Shingles found in few documents: one shuffle brings each small region together.
    near = Window.partitionBy("region")
    small = (keys.where("not common").withColumn("low", F.min("class_id").over(near))
             .withColumn("high", F.max("class_id").over(near)).where("low < high").select("region", "class_id", "own", "least"))
    # Shingles of large groups: equal rows merge before the shuffle, and the join splits hot regions.
    large = saved(keys.where("common").select("region", "class_id", "own", "least").distinct(), TEXT_ROWS)
    several = saved(large.groupBy("region").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
                    .where("low < high").select("region"))
    regions = saved(small.distinct().unionByName(large.join(several, "region", "left_semi")), TEXT_ROWS)
    often = regions.groupBy("class_id", "least").count().where("count >= least").select("class_id")
    return saved(regions.join(often, "class_id", "left_semi"))


def _id_slot(row_id: Column) -> Column:
    """One of about a million slots for a document's id."""
    return F.pmod(F.xxhash64(row_id), F.lit(1 << 20)).cast("int")


def _sets_of(wanted: DataFrame, profiles: DataFrame, texts: DataFrame) -> DataFrame:
    """The sets (class_id, shingles) of the wanted classes, and of a few others."""
    # The list of slots is bounded, so it can be broadcast at any size of the corpus; a few texts too many do no harm.
    slots = wanted.distinct().join(profiles, "class_id").select(_id_slot(F.col("first_id")).alias("slot")).distinct()
    chosen = texts.withColumn("slot", _id_slot(F.col("row_id"))).join(F.broadcast(slots), "slot", "left_semi")
    return saved(chosen.select("text").mapInArrow(_sets, "class_id long, shingles array<long>").dropDuplicates(["class_id"]), TEXT_ROWS)


def _linked_pairs(pairs: DataFrame, profiles: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes that are linked: first judged by their profiles, then by their whole sets."""
    def side(name: str, other: str) -> DataFrame:
        return profiles.select(F.col("class_id").alias(name), F.col("n_shingles").alias(f"n{other}"), F.col("profile").alias(f"p{other}"))

    total = F.col("n1") + F.col("n2")
    short = F.least(F.size("p1"), F.size("p2"))

    def folded(profile: str) -> Column:
        return F.when(F.size(profile) == short, F.col(profile)).otherwise(
            F.zip_with(F.slice(profile, 1, short), F.slice(profile, short + 1, short), lambda a, b: a.bitwiseXOR(b)))

    differ = F.aggregate(F.zip_with(folded("p1"), folded("p2"), lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)
    apart = F.when(F.greatest(F.size("p1"), F.size("p2")) <= 2 * short, differ).otherwise(F.abs(F.col("n1") - F.col("n2")))
    close = saved(pairs.join(side("a", "1"), "a").join(side("b", "2"), "b").where(9 * apart <= total).select("a", "b"))
    sets = _sets_of(close.select(F.col("a").alias("class_id")).union(close.select("b")), profiles, texts)
    both = F.size(F.array_intersect("s1", "s2"))
    return saved(close.join(sets.toDF("a", "s1"), "a").join(sets.toDF("b", "s2"), "b")
                 .where(100 * both >= 80 * (F.size("s1") + F.size("s2") - both)).select("a", "b"))


def _by_differences(near: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes around one pivot that may be linked, though not both are linked with the pivot.

    ``near`` has rows (pivot, class_id, n, n_pivot, differs), the last being the shingles in which class and pivot differ.
    Linked sets of n and m shingles differ in (n + m) / 9 at most, so classes d and e shingles away from the pivot have
    at least (d + e - (n + m) / 9) / 2 of these differences in common. With the rarest differences first, two classes
    then share one among their first few.
    """
    size = F.size("differs")
    near = near.withColumn("d", size).withColumn("linked", 9 * size <= F.col("n") + F.col("n_pivot"))
    open_ = near.groupBy("pivot").agg(F.count("*").alias("size"), F.count_if(~F.col("linked")).alias("apart")).where("size > 1 and apart > 0")
    single = near.join(open_.select("pivot"), "pivot", "left_semi").select("pivot", "class_id", F.explode("differs").alias("shingle"))
    # Differences that the same classes have, such as those of one edit, are one block. What only one class has can't be shared.
    blocks = (single.groupBy("pivot", "shingle").agg(F.count("*").alias("classes"), F.bit_xor(F.xxhash64("class_id")).alias("block"))
              .where("classes > 1"))
    sizes = single.join(blocks, ["pivot", "shingle"]).groupBy("pivot", "class_id", "classes", "block").agg(F.count("*").alias("size"))
    onward = Window.partitionBy("pivot", "class_id").orderBy(F.desc("classes"), F.desc("block"))
    shared = saved(sizes.withColumn("left", F.sum("size").over(onward)).join(near.drop("differs"), ["pivot", "class_id"]))
    # Of each pair, b is the class farther from the pivot. Linked sets also differ in a quarter of either at most.
    far = F.when(F.col("linked"), F.greatest("d", (0.8 * F.col("n") + F.col("n_pivot")) / 9)).otherwise(F.col("d"))
    least_a = F.ceil((far + F.col("d") - F.col("n") / 4) / 2 - 1e-6)
    least_b = F.ceil(F.col("d") - F.col("n") / 4)

    def first(least: Column, name: str, other: Column) -> DataFrame:
        return shared.where(F.col("left") >= F.greatest(least, F.lit(1))).select(
            "pivot", "block", other.alias("other"), F.struct("d", "class_id", "n", "linked", "left").alias(name))

    a = first(least_a, "a", F.explode(F.when(F.col("linked"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    b = first(least_b, "b", F.col("linked"))
    common = F.least("a.left", "b.left")  # differences that both can share from this one on
    return (a.join(b, ["pivot", "block", "other"])
            .where((F.struct("a.d", "a.class_id") < F.struct("b.d", "b.class_id"))
                   & (18 * common >= 9 * (F.col("a.d") + F.col("b.d")) - F.col("a.n") - F.col("b.n")))
            .select(F.col("a.class_id").alias("a"), F.col("b.class_id").alias("b")))


def _links(regions: DataFrame, profiles: DataFrame, texts: DataFrame) -> DataFrame:
    """Exact links (a, b) that connect the classes of all regions as all links would."""
    sizes = saved(regions.groupBy("region").agg((F.count("*") > SMALL).alias("large"), F.count("*").alias("size")).where("size > 1"))
    rows = regions.join(sizes, "region")
    # A linked pair meets ``least`` times: in small regions, where all pairs are listed, or in large ones.
    often = saved(rows.groupBy("class_id").agg(F.count_if("large").alias("often")))
    rows = saved(rows.join(often, "class_id").select("region", "class_id", "own", "least", "often", "large"))
    small = rows.where("not large").select("region", F.struct("class_id", "least", "often").alias("a"))
    pairs = (small.join(small.withColumnRenamed("a", "b"), "region").where("a.class_id < b.class_id")
             .groupBy(F.col("a.class_id").alias("a"), F.col("b.class_id").alias("b"))
             .agg(F.count("*").alias("met"), F.first(F.least("a.least", "b.least") - F.least("a.often", "b.often")).alias("least"))
             .where("met >= least").select("a", "b"))
    # Pairs that meet in large regions only. Classes with few shingles of their own are central: near copies share most.
    large = rows.where("large and often >= least").select("region", "class_id", "own")
    pivots = large.groupBy("region").agg(F.min(F.struct("own", "class_id")).getField("class_id").alias("pivot"))
    star = saved(large.join(pivots, "region").where("class_id <> pivot").select("class_id", "pivot").distinct())
    sets = _sets_of(star.select("class_id").union(star.select("pivot")), profiles, texts)
    near = saved(star.join(sets, "class_id").join(sets.toDF("pivot", "other"), "pivot").select(
        "pivot", "class_id", F.size("shingles").alias("n"), F.size("other").alias("n_pivot"),
        F.concat(F.array_except("shingles", "other"), F.array_except("other", "shingles")).alias("differs")))
    linked = near.where(9 * F.size("differs") <= F.col("n") + F.col("n_pivot")).select(F.col("class_id").alias("a"), F.col("pivot").alias("b"))
    more = pairs.unionByName(_by_differences(near)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return linked.unionByName(_linked_pairs(more, profiles, texts))


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that links of a Jaccard similarity of 0.8 or more connect: (id, n_shingles, component_id).

    One row per input row; other columns of ``docs`` are not read. ``component_id`` is the smallest id of the group.
    A null, empty or blank text has no shingles and stays alone. Rows with a repeated id are compared as they are;
    rows without an id take part, but give no group its name. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("row_id"), F.col(text_col).alias("text"))
    schema = "row_id long, n_shingles long, class_id long, profile array<long>, slot long, repeats long"
    scanned = saved(texts.mapInArrow(_classes, schema), TEXT_ROWS)
    rows = scanned.where("slot is null").select("row_id", "n_shingles", "class_id")
    regions = _regions(texts, _shared_slots(scanned.where("slot is not null")))
    classes = scanned.where("class_id is not null").groupBy("class_id")
    first_id = saved(classes.agg(F.min("row_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("profile").alias("profile")))
    roots = connected_components(_links(regions, first_id, texts)).withColumnRenamed("node", "class_id")
    named = first_id.select("class_id", "first_id").join(roots, "class_id", "left").withColumn("root", F.coalesce("root", "class_id"))
    names = saved(named.groupBy("root").agg(F.min("first_id").alias("component_id")))
    labels = saved(named.join(names, "root").select("class_id", "component_id"))
    full = rows.where("class_id is not null").join(labels, "class_id").select("row_id", "n_shingles", "component_id")
    alone = rows.where("class_id is null").select("row_id", "n_shingles", F.col("row_id").alias("component_id"))
    return full.unionByName(alone).withColumnRenamed("row_id", id_col)
