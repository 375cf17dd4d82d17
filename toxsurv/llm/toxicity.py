"""Toxicity scores from a linear classifier on character n-grams, weighted by naive Bayes log-count ratios.

Each n-gram that is present in a text counts with the logarithm of how much more often toxic texts hold it than
others. A logistic regression learns how far to trust every one of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxsurv.llm.char_grams import SLOT_BITS, char_grams
from toxsurv.llm.common import short_runs

SIZES = (3, 4, 5)
MAX_TRAINING_ROWS = 8000
MAX_FEATURES = 20_000


@dataclass
class ToxicityModel:
    weights: np.ndarray  # one for each n-gram slot, 0 where the n-gram tells nothing
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        wanted = self.weights != 0
        for size in _present(texts, wanted):
            total += np.bincount(size[0], self.weights[size[1]], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _present(texts: list[str | None], wanted: np.ndarray | None = None):
    """(text number, slot) of each n-gram slot present in a text, once for each n-gram size."""
    for owner, slot in char_grams(texts, SIZES, wanted):
        yield np.divmod(np.unique((owner << SLOT_BITS) | slot), 1 << SLOT_BITS)


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """At most ``max_rows`` labelled documents (text, toxic), chosen by a hash of their id."""
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").limit(max_rows)


def train_toxicity(rows: DataFrame, steps: int = 300, penalty: float = 1.0) -> ToxicityModel:
    """Fit the classifier on the bounded table ``rows`` (text, toxic).

    Without rows of both labels there is nothing to learn, and every text gets the share of toxic rows as its score.
    """
    sample = rows.toPandas()
    toxic = sample["toxic"].to_numpy(dtype=float) if len(sample) else np.zeros(0)
    weights = np.zeros(1 << SLOT_BITS)
    if not 0 < toxic.sum() < len(toxic):
        share = toxic.mean() if len(toxic) else 0.0
        return ToxicityModel(weights, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    texts = sample["text"].tolist()
    bad, good = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
    for start in range(0, len(texts), 500):
        for owner, slot in _present(texts[start:start + 500]):
            is_bad = toxic[owner + start] == 1
            bad += np.bincount(slot[is_bad], minlength=1 << SLOT_BITS)
            good += np.bincount(slot[~is_bad], minlength=1 << SLOT_BITS)
    ratio = np.log((bad + 1) / (toxic.sum() + 2)) - np.log((good + 1) / (len(toxic) - toxic.sum() + 2))
    # Keep the n-grams whose ratio stands out most from chance.
    evidence = np.abs(ratio) / np.sqrt(1 / (bad + 1) + 1 / (good + 1))
    evidence[bad + good < 3] = 0
    kept = np.sort(np.argsort(-evidence, kind="stable")[:MAX_FEATURES])
    kept = kept[evidence[kept] > 3]
    place = np.full(1 << SLOT_BITS, -1)
    place[kept] = np.arange(len(kept))
    rows_held, columns_held = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    for start in range(0, len(texts), 500):  # only the kept n-grams of the sample are held in memory
        for owner, slot in _present(texts[start:start + 500], place >= 0):
            rows_held.append((owner + start).astype(np.int32))
            columns_held.append(place[slot].astype(np.int32))
    row, column = np.concatenate(rows_held), np.concatenate(columns_held)
    value = ratio[kept][column]
    # Logistic regression with a ridge penalty, by gradient steps with momentum (Adam).
    w, bias = np.zeros(len(kept)), float(np.log(toxic.mean() / (1 - toxic.mean())))
    m, v = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * w[column], minlength=len(toxic)) + bias, -500, 500)))
        error = (p - toxic) / len(toxic)
        gradient = np.append(np.bincount(column, value * error[row], minlength=len(kept)) + penalty * w / len(toxic), error.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        move = 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
        w, bias = w - move[:-1], bias - move[-1]
    weights[kept] = w * ratio[kept]
    return ToxicityModel(weights, float(bias))


def toxicity_score(docs: DataFrame, model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A column function from text to its score from 0 to 1; null and empty texts get the score of no evidence.

    Each row is scored on its own, so repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *map(shared.value.score, short_runs(texts))]))

    return score
