"""Classifiers and personal data on inputs without limits: many languages, very long texts and words, clashing names."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from toxsurv.llm import language_id, toxicity
from toxsurv.llm.common import short_runs
from toxsurv.llm.personal_data import personal_spans, redact


def test_more_than_two_hundred_languages(spark):
    """Made-up languages, each with letters of its own."""
    rng = random.Random(3)
    rows = []
    for n in range(230):
        letters = [chr(0x4E00 + 12 * n + i) for i in range(12)]
        rows += [("".join(rng.choices(letters, k=60)), f"l{n:03d}", 10 * n + i) for i in range(4)]
    model = language_id.train_language(language_id.training_rows(spark.createDataFrame(rows, "text string, lang string, doc_id long")))
    assert len(model.languages) == 230
    scores = model.scores([text for text, *_ in rows[::4]])
    assert [model.languages[i] for i in scores.argmax(1)] == [lang for _, lang, _ in rows[::4]]


def test_signs_are_no_letters(spark):
    model = language_id.train_language(spark.createDataFrame([("the cat", "en"), ("le chat", "fr")], "text string, lang string"))
    docs = spark.createDataFrame([("½ ²",), ("12 _ !",), ("",), (None,), ("the cat",), ("the cat",)], "text string")
    found = [r[0] for r in docs.select(language_id.predict_language(docs, model)("text")).collect()]
    assert [r["lang"] for r in found] == ["und"] * 4 + ["en"] * 2 and found[4] == found[5]


@pytest.mark.parametrize("kind", ["toxicity", "language"])
def test_memory_of_very_long_texts_is_bounded(spark, kind):
    """Fifty texts of 200,000 characters take no more memory than a few."""
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefghij klmnop", k=200_000)) for _ in range(5)] * 10
    if kind == "toxicity":
        rows = [("good words here", 0), ("bad words there", 1)] * 10
        score = toxicity.train_toxicity(spark.createDataFrame(rows, "text string, toxic int")).score
    else:
        score = language_id.train_language(spark.createDataFrame([("the cat", "en"), ("le chat", "fr")], "text string, lang string")).scores
    tracemalloc.start()
    done = [score(part) for part in short_runs(pa.array(texts))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(map(len, done)) == 50 and peak < 80e6


def test_long_neighbouring_words_count_in_full(spark):
    """Made-up texts: the word before a value differs from the one before known cards only in its first letter."""
    word, other = "x" + "a" * 60, "y" + "a" * 60
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "5105105105105100", "4222222222222220"]
    texts = [f"{word} {card} end{i}" for i, card in enumerate(cards)] + [f"{word} AB-1234567 x", f"{other} CD-7654321 x"]
    rows = personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    by_id = {r["id"]: [s["found_by"] for s in r["spans"]] for r in rows}
    assert by_id[5] == ["context"] and by_id[6] == []


def test_redact_keeps_clashing_columns(spark):
    """Made-up rows whose columns have the names that the search uses."""
    docs = spark.createDataFrame([(1, "write to ann@example.org", "a", 2, "c"), (1, None, "a", 2, "c")],
                                 "doc_id long, text string, _spans string, _id int, spans string")
    assert sorted(map(tuple, redact(docs).collect()), key=str) == sorted(
        [(1, "write to <email>", "a", 2, "c"), (1, None, "a", 2, "c")], key=str)
