"""Language identification with a string kernel, Nyström landmarks and one-versus-rest kernel ridge regression.

The kernel of two texts is the number of character n-grams of one to three letters that both hold, divided by the
geometric mean of how many each holds. A fixed number of landmark texts stands for the training texts: every text is
described by its kernel values with them, which batched matrix products give for many texts at once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxsurv.llm.char_grams import SLOT_BITS, char_grams
from toxsurv.llm.common import saved, short_runs

SIZES = (1, 2, 3)
ROWS_PER_LANGUAGE = 400
MAX_TRAINING_ROWS = 80_000
LANDMARKS = 160
COLUMNS_AT_ONCE = 16_384
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    columns: np.ndarray  # n-gram slot to matrix column, -1 for n-grams that no landmark holds
    landmarks: np.ndarray  # landmark by column: 1 if present
    weights: np.ndarray  # landmark by language
    bias: np.ndarray

    def presence(self, texts: list[str | None]) -> np.ndarray:
        return _presence(texts, self.columns, self.landmarks.shape[1])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return _kernel(self.presence(texts), self.landmarks) @ self.weights + self.bias


def _presence(texts: list[str | None], columns: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(texts), width), np.uint8)
    for owner, slot in char_grams(texts, SIZES, columns >= 0):
        out[owner, columns[slot]] = 1
    return out


def _readable(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    size_a, size_b = (np.maximum(x.sum(1, dtype=np.int64), 1) for x in (a, b))
    shared = np.zeros((len(a), len(b)), np.float32)
    for at in range(0, a.shape[1], COLUMNS_AT_ONCE):
        shared += a[:, at:at + COLUMNS_AT_ONCE].astype(np.float32) @ b[:, at:at + COLUMNS_AT_ONCE].astype(np.float32).T
    return shared / (np.sqrt(size_a)[:, None] * np.sqrt(size_b)[None, :])


def training_rows(docs: DataFrame, per_language: int = ROWS_PER_LANGUAGE, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """About ``per_language`` documents (text, lang) of each language, chosen by a hash of their id.

    With many languages each gets an equal share of ``max_rows``; rare languages keep all their documents.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = saved(known.groupBy("lang").count())
    share = min(per_language, max_rows / max(1, counts.count()))
    even = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1_000_000
    return known.join(counts, "lang").where(even < share / F.col("count")).select("text", "lang")


def train_language(rows: DataFrame, penalty: float = 1e-3) -> LanguageModel:
    """Fit the classifier on the bounded table ``rows`` (text, lang). Without rows every text is undetermined."""
    sample = rows.toPandas()
    sample = sample[sample["text"].map(_readable).astype(bool)]
    sample = sample.sort_values(["lang", "text"], kind="stable").reset_index(drop=True)
    languages = sorted(sample["lang"].unique())
    columns = np.full(1 << SLOT_BITS, -1)
    if not languages:
        return LanguageModel([], columns, np.zeros((0, 0), np.uint8), np.zeros((0, 0)), np.zeros(0))
    texts = sample["text"].tolist()
    # Landmarks: the same number for each language, spread over its texts.
    share = max(2, LANDMARKS // len(languages))
    groups = [np.flatnonzero(sample["lang"] == lang) for lang in languages]
    chosen = np.concatenate([np.unique(np.linspace(0, len(g) - 1, share).astype(int)) + g[0] for g in groups])
    marks = [texts[i] for i in chosen]
    held = np.unique(np.concatenate([slot for _, slot in char_grams(marks, SIZES)]))
    columns[held] = np.arange(len(held))
    landmarks = _presence(marks, columns, len(held))
    among = np.concatenate([_kernel(_presence(part, columns, len(held)), landmarks) for part in short_runs(pa.array(texts))])
    # Nyström: map kernel values to coordinates whose products approximate the kernel of all pairs.
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(float))
    good = values > 1e-6 * values.max()
    to_coordinates = vectors[:, good] / np.sqrt(values[good])
    coordinates = among @ to_coordinates
    target = (sample["lang"].to_numpy()[:, None] == np.array(languages)[None, :]).astype(float)
    balance = np.sqrt(1 / target.sum(0) @ target.T)[:, None]  # each language counts alike
    centre = (balance ** 2 * coordinates).sum(0) / (balance ** 2).sum()
    level = (balance ** 2 * target).sum(0) / (balance ** 2).sum()
    x, y = balance * (coordinates - centre), balance * (target - level)
    solved = np.linalg.solve(x.T @ x + penalty * np.eye(x.shape[1]), x.T @ y)
    return LanguageModel(languages, columns, landmarks, to_coordinates @ solved, level - centre @ solved)


def predict_language(docs: DataFrame, model: LanguageModel) -> Callable[[Column | str], Column]:
    """A column function from text to a struct of ``lang`` and ``score`` (0 to 1).

    A text that is null or has no letters is ``und`` with score 0. A model without languages can't judge the others:
    they are ``und`` without a score. Each row is judged on its own, so repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        fitted, names, scores = shared.value, [], []
        for part in short_runs(texts):
            readable = [*map(_readable, part)]
            if not fitted.languages:
                names += [UNDETERMINED] * len(part)
                scores += [None if ok else 0.0 for ok in readable]
                continue
            found = fitted.scores(part) if any(readable) else np.zeros((len(part), 1))
            best = found.argmax(1)
            names += [fitted.languages[b] if ok else UNDETERMINED for b, ok in zip(best, readable, strict=True)]
            scores += [float(min(1, max(0, s))) if ok else 0.0 for s, ok in zip(found.max(1), readable, strict=True)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict
