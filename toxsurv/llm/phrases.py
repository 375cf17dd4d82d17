"""Phrases whose words belong together, mined with a sample first and then exactly (Toivonen's method).

A phrase can only be frequent if its beginning and its end are. A sample of the documents proposes the phrases that may
be frequent. One pass over all documents then counts these and their negative border: every phrase that is not proposed
itself while the phrase without its last word and the one without its first word are. If no phrase of the border turns
out frequent, nothing longer was missed. Otherwise the frequent ones join the proposed set, and further passes count what
they let in, until a pass finds nothing new.

Sets of phrases travel to the tasks as bitmaps of a fixed size. A phrase that shares its place with another is counted
without need, which costs time but changes no result. The text of the frequent
phrases is read last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toxsurv.llm.common import saved, text_slices
from toxsurv.llm.shingles import mix, text_bytes, word_hashes

MAX_WORDS = 4
SLOT_BITS = 26  # bitmaps of 8 MB
SLICE_BYTES = 2_000_000
ARROW_ROWS = 1000
MAX_SEEN = 2_000_000
RANK_GROUPS = 256
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?\n\v\f\r"]] = True
_GAP = _BREAK.copy()
_GAP[[*b" \t"]] = True
_PLACE = mix(np.arange(501, 501 + MAX_WORDS, dtype=np.uint64)) | np.uint64(1)


@lru_cache(maxsize=4096)
def _language_hash(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")


def _phrases(part: pa.RecordBatch):
    """Bytes of the texts, word bounds and, for 1 to ``MAX_WORDS`` words, the key of the phrase at each word.

    Returns also where a phrase of that length lies within one piece of one text. Equal phrases of one language have
    equal keys; different ones share a key with a probability of about 1 in 10^19 a pair.
    """
    data, offsets = text_bytes(part.column("text"))
    words, begins, ends = word_hashes(data, np.unique(offsets), _GAP)
    owner = np.searchsorted(offsets, begins, side="right") - 1
    piece = np.searchsorted(np.flatnonzero(_BREAK[data]), begins) + owner
    language = np.array([_language_hash(x) for x in part.column("lang").to_pylist()], np.uint64)[owner]
    keys, whole, total = [], [], language
    for size in range(1, MAX_WORDS + 1):
        count = max(0, len(words) - size + 1)
        total = total[:count] + words[size - 1:size - 1 + count] * _PLACE[size - 1]
        keys.append(mix(total + np.uint64(size)))
        whole.append(piece[:count] == piece[size - 1:size - 1 + count])
    return data, begins, ends, owner, keys, whole


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys >> np.uint64(64 - SLOT_BITS)
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _count(proposed, before):
    """Occurrences of phrases whose beginning and end are both ``proposed``, leaving out what was so ``before``.

    Without ``before``, single words count too; without ``proposed``, all phrases.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE_BYTES):
                *_, keys, whole = _phrases(part)
                for size, (own, use) in enumerate(zip(keys, whole, strict=True), 1):
                    if size > 1 and proposed is not None:
                        shorter = keys[size - 2]
                        inside = _marked(proposed.value, shorter)
                        use = use & inside[:-1] & inside[1:]
                        if before is not None:
                            known = _marked(before.value, shorter)
                            use &= ~(known[:-1] & known[1:])
                    elif before is not None:
                        continue
                    found, n = np.unique(own[use], return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "key": pa.array(found.view(np.int64)), "words": pa.array(np.full(len(found), size, np.int32)),
                        "n": pa.array(n.astype(np.int64))})
    return run


def _texts(frequent):
    """Text of the ``frequent`` phrases, about once for each task, and the number of words of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE_BYTES):
                data, begins, ends, owner, keys, whole = _phrases(part)
                lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8).tobytes()
                langs = part.column("lang").to_pylist()
                yield pa.RecordBatch.from_pydict({
                    "key": pa.nulls(len(langs), pa.int64()), "lang": pa.array(langs, pa.string()), "phrase": pa.nulls(len(langs), pa.string()),
                    "n": pa.array(np.bincount(owner, minlength=len(langs)))})
                new = []
                for size, (own, use) in enumerate(zip(keys, whole, strict=True), 1):
                    at = np.flatnonzero(use & _marked(frequent.value, own))
                    key, first = np.unique(own[at], return_index=True)
                    unseen = ~np.isin(key, seen, assume_unique=True)
                    key, at = key[unseen], at[first[unseen]]
                    new.append(key)
                    text = [b" ".join(lower[a:b].split()) for a, b in zip(begins[at].tolist(), ends[at + size - 1].tolist(), strict=True)]
                    yield pa.RecordBatch.from_pydict({
                        "key": pa.array(key.view(np.int64)), "lang": pa.array([langs[i] for i in owner[at]], pa.string()),
                        "phrase": pa.array(text, pa.binary()).cast(pa.string()), "n": pa.nulls(len(at), pa.int64())})
                seen = np.concatenate([seen if len(seen) < MAX_SEEN else seen[:0], *new])
    return run


def _bitmap(keys: DataFrame) -> np.ndarray:
    """Bitmap of the keys' places, put together by Spark, so that the driver gets at most 16 MB."""
    slot = F.shiftrightunsigned("key", 64 - SLOT_BITS)
    rows = (keys.select(F.shiftright(slot, 6).alias("place"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - SLOT_BITS}) & 63 as int))").alias("bit"))
            .groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(1 << (SLOT_BITS - 6), np.int64)
    out[rows.column("place").to_numpy()] = rows.column("bits").to_numpy()
    return out.astype("<i8").view(np.uint8)


def phrase_counts(docs: DataFrame, min_count: int = 30, sample_share: float = 0.1, lang_col: str = "lang",
                  text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All phrases of one to four words that a language holds ``min_count`` times or more, and the words per language.

    Returns (lang, phrase, words, n) and (lang, n). A-Z counts as lower case. ``.,;:!?`` and line breaks end a piece of
    text, spaces and tabs a word; no phrase runs from one piece into the next. Rows without a language are ``und``, null
    and blank texts hold no phrase, and repeated rows count each time. ``sample_share`` of the rows propose phrases; it
    changes the number of passes, never the result.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    schema = "key long, words int, n long"

    def counted(rows: DataFrame, least: int, proposed=None, before=None) -> DataFrame:
        found = rows.mapInArrow(_count(proposed, before), schema).groupBy("key", "words").agg(F.sum("n").alias("n"))
        return saved(found.where(F.col("n") >= least), ARROW_ROWS)

    even = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1 << 20)) < int(sample_share * (1 << 20))
    known = _bitmap(counted(texts.where(even), max(2, int(min_count * sample_share))).where(F.col("words") < MAX_WORDS))
    before, found = None, []
    while True:
        shared = sc.broadcast(known)
        found.append(counted(texts, min_count, shared, before))
        if before is not None:
            before.destroy()
        before = shared
        grown = known | _bitmap(found[-1].where(F.col("words") < MAX_WORDS))
        if (grown == known).all():
            break
        known = grown
    before.destroy()
    counts = reduce(DataFrame.unionByName, found)
    def named(rows: DataFrame, wanted: DataFrame) -> DataFrame:
        shared = sc.broadcast(_bitmap(wanted))
        found = saved(rows.mapInArrow(_texts(shared), "key long, lang string, phrase string, n long"), ARROW_ROWS)
        shared.destroy()
        return found

    def names(found: DataFrame) -> DataFrame:
        return saved(found.where("key is not null").groupBy("key").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase")))

    # The sample holds the text of most phrases, so that few are left to look for in all documents.
    first = names(named(texts.where(even), counts))
    rest = named(texts, counts.join(first, "key", "left_anti"))
    second = names(rest).join(first, "key", "left_anti")
    totals = rest.where("key is null").groupBy("lang").agg(F.sum("n").alias("n"))
    return saved(counts.join(first.unionByName(second), "key").select("lang", "phrase", "words", "n")), totals


def _first_rows(rows: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows of each language with their rank; a language is ranked in parts first."""
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    ahead = rows.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    kept = ahead.where(F.col("rank") <= limit).drop("part", "rank")
    return kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= limit)


def collocations(docs: DataFrame, min_count: int = 30, limit: int = 2000, **options) -> DataFrame:
    """The ``limit`` phrases of two to four words in each language that hold together best.

    Returns (lang, rank, phrase, a, l, r, n, score). ``a`` counts the phrase and ``n`` all words of the language. A cut
    after some of its words leaves two parts that occur ``l`` and ``r`` times, and scores ``2000000 * a / (l + r)``,
    rounded down. The weakest cut counts, the first of equals. A phrase is left out if a longer one of at least
    ``min_count`` occurrences contains it in 80 % of its own cases or more. Ties go to the more frequent phrase, then to
    the first in byte order. ``options`` are those of ``phrase_counts``, which also states what odd rows give.
    """
    counts, totals = phrase_counts(docs, min_count, **options)
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(weakest)
    inner = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),
                      start -> array_join(slice(split(phrase, ' '), start, size), ' '))))""")
    longer = (phrases.where("words > 2").select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    alone = scored.join(longer, ["lang", "phrase"], "left").where("longer is null or cast(longer as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * 80")
    flat = alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = _first_rows(flat, [F.desc("score"), F.desc("a"), F.asc("phrase")], limit)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
