"""The corpus jobs against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from toxsurv.llm import language_id, packing, queries, toxicity
from toxsurv.llm.bpe import bpe_decode, bpe_encode, encode_text, encoding, rank_file
from toxsurv.llm.common import connected_components, split_by_hash
from toxsurv.llm.embedding_dedup import embedding_groups
from toxsurv.llm.html_text import page_text
from toxsurv.llm.jaccard_join import _by_differences, jaccard_groups
from toxsurv.llm.packing import pack_documents
from toxsurv.llm.personal_data import personal_spans, redact
from toxsurv.llm.sharding import shard_documents
from toxsurv.llm.vector_graph import nearest_by_inner_product

DOCS = "doc_id long, text string, component_id string, row_id int"  # columns that clash with the jobs' own names


def groups_of(links, ids):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def made_up_texts():
    """Near copies of several bases, with edits around the limit, odd texts and one long text."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n\t", "one", "One", "a b c", "a b\nC", "a b c d e", "x y"]
    for _ in range(6):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(20, 90))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return [*texts, " ".join(rng.choice(vocabulary) for _ in range(30_000))]


def wide_group():
    """Edited copies of one text, many of them too far apart to link directly."""
    rng = random.Random(6)
    base = [f"w{rng.randrange(300)}" for _ in range(150)]
    texts = []
    for number in range(160):
        copy = list(base)
        for place in rng.sample(range(150), 1 + number % 5):
            copy[place] = f"edit{number}"
        texts.append(" ".join(copy))
    return texts


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("made_up", [made_up_texts, wide_group])
def test_jaccard_groups_equal_brute_force(spark, made_up):
    texts = made_up()
    sets = [shingles(t) for t in texts]
    links = [(a, b) for b in range(len(sets)) for a in range(b)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups_of(links, range(len(texts)))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], DOCS)
    rows = jaccard_groups(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), want[i]) for i in want}
    assert jaccard_groups(docs.limit(0)).count() == 0


def test_copies_around_a_pivot_are_not_all_paired(spark):
    rng = random.Random(7)
    pivot, sets = set(range(150)), []
    for number in range(600):
        edits = rng.randint(5, 40)
        fresh = {1000 * (number + 1) + i for i in range(edits)}
        sets.append(pivot - set(rng.sample(range(150), edits)) | fresh)
        if number % 50 == 0:  # a linked copy of a copy
            sets.append(sets[-1] - {min(sets[-1])} | {-number - 1})
    rows = [(0, i + 1, len(s), 150, list(s ^ pivot)) for i, s in enumerate(sets)]
    near = spark.createDataFrame(rows, "pivot long, class_id long, n int, n_pivot int, differs array<long>")
    found = {(min(r), max(r)) for r in _by_differences(near).collect()}

    def linked(a, b):
        return 100 * len(a & b) >= 80 * len(a | b)

    close = [linked(s, pivot) for s in sets]
    links = {(a + 1, b + 1) for b in range(len(sets)) for a in range(b) if not (close[a] and close[b]) and linked(sets[a], sets[b])}
    assert links and links <= found
    assert len(found) < 2 * len(sets)


def test_one_shared_edit_makes_one_candidate(spark):
    edit = list(range(60))
    near = spark.createDataFrame([(0, 1, 150, 150, edit), (0, 2, 150, 150, [*edit, 70, 71])],
                                 "pivot long, class_id long, n int, n_pivot int, differs array<long>")
    assert [tuple(r) for r in _by_differences(near).collect()] == [(1, 2)]


def test_split_by_hash_loses_no_row(spark):
    rows = spark.range(2000).withColumn("hash", F.when(F.col("id") != 7, F.xxhash64("id")))
    wanted = rows.where("id % 10 = 0").select("hash")
    some, others = ([r["id"] for r in part.collect()] for part in split_by_hash(rows, F.col("hash"), wanted))
    assert sorted(some + others) == list(range(2000))
    assert set(range(0, 2000, 10)) <= set(some) and len(some) < 210


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51)], "a long, b long")
    assert {r["node"]: r["root"] for r in connected_components(edges).collect()} == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50}


def test_page_text_keeps_the_article_only():
    story = "The cat sat in the garden of the house and it was warm for all of them. " * 4
    page = (f"<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>{story}</div>"
            f"<article><h1>Caf&eacute; &amp; more</h1><p>{story}<br>end</p><p>Short.<script>x='</p>'</script></p></article>"
            f"<div id=comments><p>{story}</p></div><footer>{story}</footer></body></html>")
    assert page_text(page) == f"Café & more\n{story}end\nShort."
    assert page_text(None) == page_text("") == page_text("<p") == ""


@pytest.mark.parametrize("wrapper", ["layout with-sidebar", "page has-header", "sidebar-left", "no-comments"])
def test_page_text_keeps_wrapped_articles(wrapper):
    story = "The cat sat in the garden of the house and it was warm for all of them. " * 4
    beside = f"<div class=sidebar><p>{story}</p></div><div id=comments>{f'<article><p>{story}</p></article>' * 5}</div>"
    for tag in ("article", "main", "div"):
        page = f"<body><div class='{wrapper}'><{tag}><p>{story}</p><p>{story}</p></{tag}>{beside}</div></body>"
        assert page_text(page) == f"{story.strip()}\n{story.strip()}"


def test_page_text_keeps_short_paragraphs_with_a_link():
    story = "The cat sat in the garden of the house and it was warm for all of them. " * 4
    page = f"<article><p>{story}</p><p>See <a href=/r>the report</a> for details.</p><p><a href=/n>Next page</a></p></article>"
    assert page_text(page) == f"{story.strip()}\nSee the report for details."


def test_embedding_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    vectors = np.vstack([base, base[:20] + rng.standard_normal((20, 16)) * 0.2, base[:5] * 3])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] + [1.0] * 15, 1)]
    got = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links int")).collect()
    want = groups_of(near.tolist(), [r[0] for r in rows])
    assert {r["vec_id"]: r["component_id"] for r in got} == want
    assert sum(r["n_links"] for r in got) == 2 * len(near)


def test_neighbours_find_nearly_all(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((1500, 16)) * rng.random((1500, 1))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None)], "vec_id long, embedding array<double>")
    got = nearest_by_inner_product(df, F.col("vec_id") % 20 == 0, count=20).collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(75), np.arange(0, 1500, 20)] = -np.inf
    true = {(q * 20, int(i)) for q in range(75) for i in np.argsort(-scores[q])[:20]}
    assert len(got) == 1500 and len(true & {(r["query_id"], r["vec_id"]) for r in got}) >= 0.9 * len(true)


def test_neighbours_find_all_equal_vectors(spark):
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((900, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:700:2] = vectors[100]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest_by_inner_product(df, F.col("vec_id").isin(100, 698), count=40).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in got if r["query_id"] == 100] == list(range(102, 182, 2))
    assert [r["vec_id"] for r in got if r["query_id"] == 698] == list(range(100, 180, 2))


def test_shards_take_rows_only_into_a_new_one(spark):
    docs = spark.createDataFrame([(i, "é" * (i % 5), "x", 0) for i in range(2000)] + [(None, None, "x", 0)] * 2, DOCS)
    rows = shard_documents(docs, [1.0] * 8).collect()
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) > 150


TEXTS = [None, "", "Hello  world\n\n it's 42!", "naïve 😀　x <|endoftext|>", "word " * 60_000, "x" * 5000, "\x1c a\x85b   c"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_bpe_equals_the_other_library_and_round_trips(spark, name):
    other = tokenizers.Tokenizer.from_file(rank_file(name="byte_bpe_50k.json"))
    other.encode_special_tokens = True
    path = rank_file(name=name)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    rows = df.select("id", bpe_encode(path)("text").alias("ids")).select("id", "ids", bpe_decode(path)("ids").alias("back")).collect()
    for r in rows:
        text = TEXTS[r["id"]] or ""
        assert r["ids"] == other.encode(text, add_special_tokens=False).ids
        assert bytes(r["back"]) == text.encode()


def test_packing_places_every_token_once(spark):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(TEXTS)], DOCS).repartition(3)
    path = rank_file()
    pieces = pack_documents(docs, path, window=64).orderBy("sequence_id", "offset").collect()
    place = 0
    found = {}
    for p in pieces:
        assert p["sequence_id"] * 64 + p["offset"] == place and p["offset"] + p["length"] <= 64
        place += p["length"]
        found.setdefault(p["doc_id"], []).extend(np.frombuffer(p["ids"], "<u4").tolist())
    assert found == {i: [*encode_text(encoding(path), t or ""), 1] for i, t in enumerate(TEXTS)}


def test_packing_holds_few_tokens_in_python(spark, monkeypatch):
    """Texts are encoded in small runs, and the cut into sequences needs no Python at all."""
    monkeypatch.setattr(packing.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    texts = pa.record_batch({"row_id": pa.array(range(2000)), "text": pa.array([f"{i} some words " * 200 for i in range(2000)])})
    encode = packing._encode(rank_file(), 1)
    sum(rows.num_rows for rows in encode(iter([texts.slice(0, 1)])))  # the vocabulary is kept
    tracemalloc.start()
    try:
        assert sum(rows.num_rows for rows in encode(iter([texts]))) == 2000
        assert tracemalloc.get_traced_memory()[1] < 3_000_000
    finally:
        tracemalloc.stop()
    monkeypatch.undo()
    pieces = pack_documents(spark.createDataFrame([(1, "a b c", "x", 0)], DOCS), rank_file(), window=2)
    assert "InArrow" not in pieces._jdf.queryExecution().toString()
    assert [(r["start"], r["length"]) for r in pieces.orderBy("start").collect()] == [(0, 2), (2, 2)]


def test_personal_data_spans_and_redaction(spark):
    """Made-up contacts; the last digit of the second card is wrong."""
    text = "😀 a.b@c.de_f@g.hi 1.2.3.4.5 300.1.1.1 +1 (017) 555-7713 or 4111 1111-1111 1111, 4111111111111112"
    docs = spark.createDataFrame([(1, text, "x", 0), (1, text, "x", 0), (2, None, "x", 0), (None, "", "x", 0)], DOCS)
    rows = {r["id"]: r for r in personal_spans(docs).collect()}
    assert rows[1]["copies"] == 2 and rows[2]["spans"] == rows[None]["spans"] == []
    assert [text[s["start"]:s["end"]] for s in rows[1]["spans"]] == [
        "a.b@c.de", "_f@g.hi", "1.2.3.4", "4111 1111-1111 1111", "+1 (017) 555-7713"]
    clean = redact(docs)
    assert clean.columns == docs.columns and clean.count() == 4
    assert clean.where("doc_id = 1").first()["text"] == (
        "😀 <email><email> <ip>.5 300.1.1.1 <phone> or <card>, 4111111111111112")


def test_known_values_are_marked_where_patterns_miss_them(spark):
    """Made-up texts with test card numbers; another number behind a card number hides it from the fixed pattern."""
    texts = ["pay 4111111111111111 now", "pay 4111111111111111 2031 now", "12 4111 1111 1111 1111 2031", "pay 5500000000000004 2031"]
    clean = redact(spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], DOCS))
    assert [r["text"] for r in clean.orderBy("doc_id").collect()] == [
        "pay <card> now", "pay <card> 2031 now", "12 <card> 2031", "pay 5500000000000004 2031"]


def test_identifiers_end_before_a_full_stop(spark):
    """Made-up texts with a test card number."""
    texts = ["pay 4111111111111111 now", "1 4111111111111111.", "1 4111111111111111-- or"]
    clean = redact(spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], DOCS))
    assert [r["text"] for r in clean.orderBy("doc_id").collect()] == ["pay <card> now", "1 <card>.", "1 <card>-- or"]


def test_repeated_context_reveals_new_identifiers(spark):
    """Made-up texts: between the words of known values stand one of the same form and one of a new form."""
    cards = ["4111111111111111", "5500000000000004", "4012888888881881", "5105105105105100", "4222222222222220", "6011111111111117"]
    rows = [(i, f"card {c} ok", "x", 0) for i, c in enumerate(cards * 4)] + [(99, "card 4111111111111112 ok", "x", 0)]
    rows += [(100 + i, f"call +1 555 010 {1000 + i} today", "x", 0) for i in range(12)]
    rows += [(200, "call 0555-010-2000 today", "x", 0), (201, "order 0555-010-2001 shipped", "x", 0)]
    found = {r["id"]: [(s["kind"], s["start"], s["end"], s["found_by"]) for s in r["spans"]]
             for r in personal_spans(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[99] == [("card", 5, 21, "context")]
    assert found[200] == [("phone", 5, 18, "context")] and found[201] == []


def test_classifiers_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    lang = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    toxic = queries.toxicity_scores(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    assert (toxic["toxic"] == toxic["predicted"]).mean() > 0.9 and toxic["score"].between(0, 1).all()
    found = queries.document_languages(spark, sf001).where("held_out").join(lang, "doc_id").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98 and found["score"].between(0, 1).all()


def test_classifiers_without_training_rows(spark):
    none = spark.createDataFrame([], "text string, toxic int, lang string")
    assert 0 <= toxicity.train_toxicity(none.select("text", "toxic")).score(["a", None, ""]).max() < 0.5
    model = language_id.train_language(none.select("text", "lang"))
    docs = spark.createDataFrame([("a",), (None,), ("12",)], "text string")
    assert {r[0] for r in docs.select(language_id.predict_language(docs, model)("text").getField("lang")).collect()} == {"und"}


def test_readable_documents_stay_without_language_labels(spark):
    docs = spark.createDataFrame([(1, "a word", None), (2, "12 !", None), (3, None, None), (4, "слово", None)],
                                 "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_unreadable(spark, docs, "").collect()} == {1, 4}
    labelled = docs.withColumn("lang", F.when(F.col("doc_id") == 1, "en"))
    assert {r["doc_id"] for r in corpus_pipeline.drop_unreadable(spark, labelled, "").collect()} == {1, 4}


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    rows = [(1, "first text"), (1, "second text"), (2, "first text"), (None, "third text"), (None, "third text"),
            (None, "second text"), (None, "fourth text"), (3, "fifth text"), (3, "fifth text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, "first text"), (1, "second text"), (None, "third text"), (None, "fourth text"),
                                            (3, "fifth text")], key=str)


def test_stages_keep_columns_and_one_copy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(60)
    docs = docs.unionByName(docs.limit(5)).unionByName(docs.limit(5).withColumn("doc_id", F.col("doc_id") + 10_000_000))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == docs.columns, name
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf001).select("doc_id", "text").collect()
    texts = [hashlib.sha256((r["text"] or "").encode()).digest() for r in kept if r["text"]]
    assert len(texts) == len(set(texts)) and len({r["doc_id"] for r in kept}) == len(kept)
