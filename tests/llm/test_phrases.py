"""Phrase mining against a brute-force version on small made-up rows."""

import random
import re
from collections import Counter

import pytest

from toxsurv.llm.phrases import collocations

DOCS = "doc_id long, text string, lang string, phrase string, n int"  # with columns that clash with the job's own names


def brute_force(docs, min_count, limit):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[i:i + size])] += 1
    found = {k: a for k, a in counts.items() if a >= min_count and len(k[1]) > 1}
    rows = []
    for (lang, words), a in found.items():
        inside = [b for (other, longer), b in found.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if any(100 * b >= 80 * a for b in inside):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2000000 * a // (lr[0] + lr[1]), k, *lr) for k, lr in enumerate(cuts))
        rows.append((lang, " ".join(words), a, left, right, totals[lang], score))
    rows.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranked, place = [], Counter()
    for lang, *rest in rows:
        place[lang] += 1
        if place[lang] <= limit:
            ranked.append((lang, place[lang], *rest))
    return ranked


def made_up_documents():
    """Skewed random words, fixed phrases in many documents, odd rows, and one text that repeats in a third of all rows."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(25)] + ["É", "été", "A", "\x1c"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(1, None, "en", "", 0), (2, "", None, "", 0), (3, " .,\n", "en", "", 0), (4, "one", "xx", "", 0)]
    for i in range(200):
        text = "".join(rng.choices(words, weights)[0] + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.randint(1, 40)))
        docs.append((10 + i, text + rng.choice(["", "In the Middle of nowhere", "the middle of"]), rng.choice(["en", "fr", None]), "", 0))
    return docs + [(1000 + i, "same words in each row; same words", "en", "", 0) for i in range(100)]


@pytest.mark.parametrize(("share", "limit"), [(0.1, 2000), (0.0, 15), (1.0, 2000)])
def test_collocations_equal_brute_force(spark, share, limit):
    """Without a sample, every longer phrase has to come from border failures."""
    docs = made_up_documents()
    rows = collocations(spark.createDataFrame(docs, DOCS).repartition(3), min_count=8, limit=limit, sample_share=share).collect()
    want = brute_force(docs, 8, limit)
    assert any(len(r[2].split()) == 4 for r in want) or limit < 2000
    assert sorted(map(tuple, rows)) == sorted(want)


def test_collocations_of_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
