"""Risk of a poisoning in the coming year for every patient on psychotropic treatment.

A logistic model on what is known of a patient's year: dispensings of each drug class and months with a poisoning.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxsurv.functions.cleaning import is_patient

RISK_CLASSES = ["benzodiazepine", "z_drug", "opioid", "antidepressant", "stimulant", "other_psychotropic"]
MEASURES = [*RISK_CLASSES, "poisoned_months"]


def patient_years(cases: DataFrame, prepared: DataFrame, years: list[int]) -> DataFrame:
    """One row per patient and year with a psychotropic dispensing: ln(1 + count) of each measure, and the outcome.

    ``was_poisoned`` says whether a poisoning followed in the next year. Rows without a usable patient id or date don't count.
    """
    treated = (prepared.filter(is_patient("patient_id") & F.col("year").isin(years)).groupBy("patient_id", "year")
               .agg(F.max("is_psychotropic").alias("_treated"), *[F.count_if(F.col("drug_class") == c).alias(c) for c in RISK_CLASSES])
               .filter("_treated").drop("_treated"))
    at = F.year("presentation_date")
    months = (cases.filter(is_patient("patient_id") & at.between(min(years), max(years) + 1))
              .groupBy("patient_id", at.alias("_at")).agg(F.count_distinct("presentation_date").alias("_months")))
    now = months.select("patient_id", F.col("_at").alias("year"), F.col("_months").alias("poisoned_months"))
    after = months.select("patient_id", (F.col("_at") - 1).alias("year"), F.lit(True).alias("was_poisoned"))
    rows = treated.join(now, ["patient_id", "year"], "left").join(after, ["patient_id", "year"], "left")
    return rows.select("patient_id", "year", *[F.log1p(F.coalesce(F.col(m), F.lit(0)).cast("double")).alias(m) for m in MEASURES],
                       F.coalesce("was_poisoned", F.lit(False)).alias("was_poisoned"))


def _log_odds(weights: np.ndarray) -> Column:
    return sum((F.lit(float(w)) * F.col(m) for w, m in zip(weights[1:], MEASURES, strict=True)), F.lit(float(weights[0])))


def alike_patients(rows: DataFrame) -> DataFrame:
    """Patients with equal measures and outcome as one row with their number ``n``: all that fitting needs."""
    return rows.groupBy(*MEASURES, "was_poisoned").agg(F.count("*").alias("n"))


def fit_risk(alike: DataFrame, penalty: float = 1.0, precision: float = 1e-10) -> np.ndarray:
    """Intercept and weight of each measure that fit ``alike_patients`` best, found by Newton's method.

    Minimises the negative log-likelihood plus half of ``penalty`` times the sum of squares of all weights, the intercept
    included. Each step is one aggregate over the table; only its sums reach the driver. Without patients all are 0.
    """
    size = len(MEASURES) + 1
    x = [F.lit(1.0), *map(F.col, MEASURES)]
    upper = [(i, j) for i in range(size) for j in range(i, size)]

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z, y = F.col("_z"), F.col("was_poisoned").cast("double")
        p = F.col("_p")
        loss = F.log1p(F.exp(-F.abs(z))) + F.greatest(z, F.lit(0.0)) - y * z
        row = alike.withColumn("_z", _log_odds(weights)).withColumn("_p", 1 / (1 + F.exp(-z))).agg(
            F.sum(F.col("n") * loss), *[F.sum(F.col("n") * (p - y) * a) for a in x],
            *[F.sum(F.col("n") * p * (1 - p) * x[i] * x[j]) for i, j in upper]).first()
        values = np.array([v or 0.0 for v in row])
        curve = np.zeros((size, size))
        for (i, j), v in zip(upper, values[size + 1:], strict=True):
            curve[i, j] = curve[j, i] = v
        return (values[0] + penalty / 2 * weights @ weights, values[1:size + 1] + penalty * weights, curve + penalty * np.eye(size))

    weights = np.zeros(size)
    loss, slope, curve = sums(weights)
    while True:
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < precision:
            return weights - step
        after = sums(weights - step)
        while after[0] > loss * (1 + 1e-12):  # too far: the loss must fall
            step /= 2
            after = sums(weights - step)
        weights, (loss, slope, curve) = weights - step, after


def risk_scores(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    return rows.select("patient_id", (1 / (1 + F.exp(-_log_odds(weights)))).alias("score"), "was_poisoned")


def poisoned_by_tenth(scores: DataFrame) -> DataFrame:
    """Patients and poisoned patients per tenth of the scores, 10 the highest; equal scores share a tenth.

    The limits between tenths are exact to a ten-thousandth of the patients.
    """
    limits = scores.agg(F.percentile_approx("score", [i / 10 for i in range(1, 10)], 10_000)).first()[0] or []
    tenth = sum(((F.col("score") > limit).cast("int") for limit in limits), F.lit(1))
    return scores.groupBy(tenth.alias("tenth")).agg(F.count("*").alias("n_patients"), F.count_if("was_poisoned").alias("n_poisoned"))
