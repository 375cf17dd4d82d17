"""Token ids in binary files of directly addressable codes, from which any token can be read on its own.

An id is split into chunks of eight bits, the lowest first. The first chunks of all ids form level 1; ids with more
chunks continue on level 2, and so on. A bitmap beside each level tells which ids continue. Where an id stands on the next
level follows from the number of marks before it, which a rank directory gives for every 512th place. So one token needs
a few small reads, and no block is ever decoded. A file holds, all little-endian:

* the 8 bytes ``TOKDAC01``, the number of levels, and the number of chunks on each level (64-bit);
* for each level its chunks, and for each but the last the bitmap (lowest bit first) and the rank directory (32-bit).

Files hold whole documents in ascending order of their ids. Every attempt at a task writes files of new names, and the
index names those of the attempt that succeeded, so a lost executor leaves stray files but no wrong ones.
"""

from __future__ import annotations

import os
import re
import string
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from toxsurv.llm.common import saved, text_slices

MAGIC = b"TOKDAC01"
RANK_STEP = 512
FILE_TOKENS = 2_000_000
SLICE_BYTES = 4_000_000
ARROW_ROWS = 4000
READ_TOKENS = 1_000_000
_ONES = np.array([bin(b).count("1") for b in range(256)], np.int64)


def addressable_codes(ids: np.ndarray) -> bytes:
    """The bytes of a file that holds ``ids`` (at most 2^32 of them, each below 2^32)."""
    rest, levels = np.asarray(ids, np.uint32), []
    while True:
        chunks, more = (rest & 255).astype(np.uint8), rest > 255
        levels.append((chunks, more))
        if not more.any():
            break
        rest = rest[more] >> 8
    parts = [MAGIC, np.array([len(levels), *(len(chunks) for chunks, _ in levels)], "<u8").tobytes()]
    for chunks, more in levels[:-1]:
        ranks = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.int64))[:-1]])
        parts += [chunks.tobytes(), np.packbits(more, bitorder="little").tobytes(), ranks.astype("<u4").tobytes()]
    return b"".join([*parts, levels[-1][0].tobytes()])


class TokenFile:
    """Reads tokens at any place of a file of addressable codes, given a ``pyarrow`` file that can seek."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        if file.read_at(8, 0) != MAGIC:
            raise ValueError("not a file of addressable codes")
        levels = int(np.frombuffer(file.read_at(8, 8), "<u8")[0])
        counts = np.frombuffer(file.read_at(8 * levels, 16), "<u8").astype(int).tolist()
        self._places, at = [], 16 + 8 * levels
        for count in counts:
            bits, ranks = at + count, at + count + (count + 7) // 8
            self._places.append((at, bits, ranks))
            at = ranks + 4 * -(-count // RANK_STEP)
        self._size = counts[0]

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, place: int) -> int:
        return int(self.read(place, 1)[0])

    def read(self, first: int, count: int) -> np.ndarray:
        """The ids of ``count`` tokens from place ``first`` on."""
        if first < 0 or count < 0 or first + count > self._size:
            raise IndexError(f"tokens {first} to {first + count} of {self._size}")
        return self._level(0, first, count)

    def _level(self, level: int, first: int, count: int) -> np.ndarray:
        if not count:
            return np.zeros(0, np.uint32)
        chunks, bits, ranks = self._places[level]
        ids = np.frombuffer(self._file.read_at(count, chunks + first), np.uint8).astype(np.uint32)
        if level == len(self._places) - 1:
            return ids
        block = first // RANK_STEP
        begin = block * RANK_STEP // 8
        marks = np.frombuffer(self._file.read_at((first + count + 7) // 8 - begin, bits + begin), np.uint8)
        marks = np.unpackbits(marks, bitorder="little")[:first + count - 8 * begin]
        skipped = first - 8 * begin
        before = int(np.frombuffer(self._file.read_at(4, ranks + 4 * block), "<u4")[0]) + int(marks[:skipped].sum())
        more = marks[skipped:].astype(bool)
        ids[more] |= self._level(level + 1, before, int(more.sum())) << np.uint32(8)
        return ids


class WordEncoder:
    """Encodes texts with a tokenizer that marks the ends of words and never joins words across spaces.

    Texts are cut at spaces, at line breaks and between a plain letter and the sign behind it, and the tokenizer gets each
    different word only once. It gets many words in one text. Words of plain letters are told apart by their end marks;
    the others are parted by a control character that is a token of its own.
    """

    MARK = "\x01"
    MAX_WORDS = 400_000
    AT_ONCE = 200
    _PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        mark = self._plain([self.MARK])
        suffix = self._tokenizer.model.end_of_word_suffix
        if len(mark) != 1 or not suffix:
            raise ValueError("the tokenizer must mark the ends of words and have a token for each control character")
        self._mark = mark[0]
        letters = string.ascii_lowercase
        self._ignores_case = np.array_equal(self._plain([letters]), self._plain([letters.upper()]))
        # Where the steps before the model leave small letters as they are, the model can have such words at once.
        steps, self._model = self._tokenizer, self._tokenizer.model
        self._leaves_letters = (steps.normalizer.normalize_str(letters) == letters
                                and [piece for piece, _ in steps.pre_tokenizer.pre_tokenize_str(letters)] == [letters])
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._ends[[i for token, i in self._tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(suffix)]] = True
        self._forget()

    def _plain(self, texts: list[str]) -> np.ndarray:
        found = (x for i in range(0, len(texts), 10) for x in self._tokenizer.encode_batch_fast(texts[i:i + 10], add_special_tokens=False))
        return np.concatenate([np.zeros(0, np.uint32), *(np.array(x.ids, np.uint32) for x in found)])

    def _joined(self, words: list[str], between: str) -> np.ndarray:
        """Ids of the words with ``between`` after each."""
        return self._plain([between.join([*words[i:i + self.AT_ONCE], ""]) for i in range(0, len(words), self.AT_ONCE)])

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._ids, self._sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        small, plain, marked, odd = [], [], [], []
        for word in words:
            if self._leaves_letters and word.isascii() and word.isalpha() and word.islower():
                small.append(word)
            else:
                (plain if self._PLAIN.fullmatch(word) else odd if self.MARK in word else marked).append(word)
        direct = [[token.id for token in self._model.tokenize(word)] for word in small]
        ids = self._joined(plain, " ")
        bounds = np.flatnonzero(self._ends[ids]) + 1
        parted = self._joined(marked, f" {self.MARK} ")
        marks = np.flatnonzero(parted == self._mark)
        rest = [self._plain([word]) for word in odd]
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(direct), np.uint32), ids, np.delete(parted, marks), *rest])
        self._sizes = np.concatenate([self._sizes, np.fromiter(map(len, direct), np.int64), np.diff(bounds, prepend=0), np.diff(marks, prepend=-1) - 1,
                                      np.array([len(x) for x in rest], np.int64)])
        self._numbers.update(zip([*small, *plain, *marked, *odd], range(len(self._numbers), len(self._sizes))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has; null is the empty text."""
        # The first step copies the texts: the next one gives wrong bytes for a slice of an array.
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " ")
        if self._ignores_case:
            texts = pc.ascii_lower(texts)
        texts = pc.replace_substring_regex(texts, "([A-Za-z])([.,;:!?])", r"\1 \2")
        rows = pc.split_pattern(texts, " ")
        words = rows.flatten().dictionary_encode()
        different = words.dictionary.to_pylist()
        if len(self._numbers) > self.MAX_WORDS:
            self._forget()
        if new := [word for word in different if word not in self._numbers]:
            self._learn(new)
        numbers = np.array([self._numbers[word] for word in different], np.int64)[words.indices.to_numpy()]
        taken = self._sizes[numbers]
        ends = np.cumsum(taken)
        begins = (np.cumsum(self._sizes) - self._sizes)[numbers]
        ids = self._ids[np.repeat(begins - (ends - taken), taken) + np.arange(ends[-1] if len(ends) else 0)]
        last = np.cumsum(rows.value_lengths().to_numpy()) - 1
        return ids, np.diff(ends[last], prepend=0)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a process, so that later ones know the words of earlier ones."""
    return WordEncoder(path)


def _folder(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a folder named as Hadoop or Python names it."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = f"file://{uri[5:]}"
    return FileSystem.from_uri(uri)


def _write(path: str, folder: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (system, base) = word_encoder(path), _folder(folder)
        system.create_dir(base, recursive=True)
        part, before, held, name, waiting = TaskContext.get().partitionId(), 0, 0, "", []

        def close() -> None:
            if waiting:
                with system.open_output_stream(f"{base}/{name}") as file:
                    file.write(addressable_codes(np.concatenate(waiting)))
                waiting.clear()

        for batch in batches:
            for rows in text_slices(batch, max_bytes=SLICE_BYTES):
                if held >= FILE_TOKENS or not waiting:
                    close()
                    held, name = 0, f"{part:06d}-{uuid.uuid4().hex}.tok"
                ids, sizes = encoder.encode(rows.column("text"))
                ids = np.insert(ids, np.cumsum(sizes), np.uint32(end_id))
                sizes = sizes + 1
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_pydict({
                    "row_id": rows.column("row_id"), "part": pa.array(np.full(len(sizes), part, np.int32)),
                    "before": pa.array(before + ends - sizes), "n_tokens": pa.array(sizes),
                    "file": pa.array([name] * len(sizes)), "place": pa.array(held + ends - sizes)})
                waiting.append(ids)
                held, before = held + len(ids), before + len(ids)
        close()
    return run


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode whole documents into token files under ``folder``, in ascending order of their ids, and return the index.

    The index has a row for each document: its id, ``start`` (the tokens of all documents before it), ``n_tokens`` (with
    ``end_id``, which closes each document), the ``file`` and the ``place`` of its first token there. ``tokenizer`` is a
    file of the tokenizers library that every executor can read; ``folder`` is a shared one that pyarrow can open. A null
    text is empty and holds only the closing id. Documents without an id come first; rows of one id stay in the order of
    the table. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("row_id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("turn"))
    kind = texts.schema["row_id"].dataType.simpleString()
    ordered = texts.repartitionByRange("row_id", "turn").sortWithinPartitions("row_id", "turn").select("row_id", "text")
    index = saved(ordered.mapInArrow(_write(tokenizer, folder, end_id),
                                     f"row_id {kind}, part int, before long, n_tokens long, file string, place long"), ARROW_ROWS)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition, so the single ordered sum and the broadcast stay small at any size of the corpus.
    places = (index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
              .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("partition_start")))
    return index.join(F.broadcast(places), "part").select(
        F.col("row_id").alias(id_col), (F.col("partition_start") + F.col("before")).alias("start"), "n_tokens", "file", "place")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _folder(folder)
        name, file = None, None
        for batch in batches:
            files, places, sizes = (batch.column(c).to_pylist() for c in ("file", "place", "n_tokens"))
            first = 0
            while first < batch.num_rows:  # documents that follow each other in a file are read together
                last, end = first + 1, places[first] + sizes[first]
                while (last < batch.num_rows and files[last] == files[first] and places[last] == end
                       and end + sizes[last] - places[first] <= READ_TOKENS):
                    end += sizes[last]
                    last += 1
                if files[first] != name:
                    name = files[first]
                    file = TokenFile(system.open_input_file(f"{base}/{name}"))
                ids = file.read(places[first], end - places[first]).astype("<u4").tobytes()
                bounds = 4 * np.cumsum([0, *sizes[first:last]])
                columns = {c: batch.column(c).slice(first, last - first) for c in ("row_id", "start", "n_tokens")}
                found = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_pydict({**columns, "ids": pa.array(found, pa.binary())})
                first = last
    return run


def read_token_files(index: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of an index read back from their files: id, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers. Any rows of the index will do, in any order.
    """
    kind = index.schema[id_col].dataType.simpleString()
    rows = index.withColumnRenamed(id_col, "row_id")
    return rows.mapInArrow(_read(folder), f"row_id {kind}, start long, n_tokens long, ids binary").withColumnRenamed("row_id", id_col)


def word_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
