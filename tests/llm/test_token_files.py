"""Token files: random access, exact round trips, and the query's digests against the tokenizers library."""

import glob
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from toxsurv.llm import queries
from toxsurv.llm.token_files import TokenFile, WordEncoder, addressable_codes, read_token_files, word_tokenizer, write_token_files

ODD_TEXTS = [None, "", " ", "\n\n", "It's  a\ttest of spaces", "Café ́ x", "a\x01b \x01 c", "<|endoftext|> x", "x\x1cy\x85z",
             "ΣΑΣ ΣΑΣ.", "👩‍👩‍👧 1234 '' 're", "w" * 5000, "it's, Isn't! Ünder... İstanbul. ÀÉ?! don'T", "long " * 60_000]


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(word_tokenizer())
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("most", [200, 70_000, (1 << 32) - 1])
def test_any_token_can_be_read_alone(most):
    rng = np.random.default_rng(2)
    ids = np.where(rng.random(5000) < 0.5, rng.integers(0, 256, 5000), rng.integers(0, most, 5000, endpoint=True)).astype(np.uint32)
    file = TokenFile(pa.BufferReader(addressable_codes(ids)))
    assert len(file) == 5000 and all(file[i] == ids[i] for i in [0, 511, 512, 513, 4999, *range(1000, 1100)])
    for first, count in [(0, 5000), (511, 2), (512, 1024), (4999, 1), (777, 0)]:
        assert (file.read(first, count) == ids[first:first + count]).all()
    with pytest.raises(IndexError):
        file.read(4999, 2)
    assert len(TokenFile(pa.BufferReader(addressable_codes(np.zeros(0, np.uint32))))) == 0


def test_word_encoder_equals_the_tokenizer():
    encoder = WordEncoder(word_tokenizer())
    texts = ["Été. ÉTÉ, était; où? " * 40] + ODD_TEXTS
    for _ in range(2):  # the second time all words are known
        ids, sizes = encoder.encode(pa.array(texts).slice(1))
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == plain_ids(ODD_TEXTS)


def test_documents_survive_the_files(spark, scratch_dir):
    """Made-up documents with repeated ids, columns that clash with the job's own names, and a shuffled order."""
    rows = [(i // 2 if i < 4 else i, t, 0, "f") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", 0, "f")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, file string").repartition(3)
    folder = os.path.join(scratch_dir, "tokens")
    index = write_token_files(docs, word_tokenizer(), folder)
    found = read_token_files(index, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1].tolist()
    want = sorted((r[0] or 0, np.array([*ids, 2], "<u4").tobytes()) for r, ids in zip(rows, plain_ids([r[1] for r in rows]), strict=True))
    assert sorted((r["doc_id"] or 0, bytes(r["ids"])) for r in found) == want
    assert glob.glob(f"{folder}/*.tok")
    one = index.where("doc_id = 5")
    assert bytes(read_token_files(one, folder).first()["ids"]) == dict(want)[5]
    empty = write_token_files(docs.limit(0), word_tokenizer(), folder + "-empty")
    assert read_token_files(empty, folder + "-empty").count() == 0


def test_query_digests(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
    rows, start = [], 0
    for doc, ids in zip(docs, plain_ids([d["text"] for d in docs]), strict=True):
        rows.append((doc["doc_id"], start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4").tobytes())))
        start += len(ids) + 1
    assert sorted(map(tuple, queries.token_file_contents(spark, folder).collect())) == sorted(rows)
    assert queries.token_file_contents(spark, folder).agg(F.sum("n_tokens")).first()[0] == start
