"""Risk scores against plain Python on made-up patients, and the study on whole tables."""

import math
import random

import pytest

from toxsurv.operators import risk as rk
from toxsurv.plans import studies as st

PLACEHOLDER = "MB-" + "0" * 64
DISPENSINGS = "patient_id string, year int, drug_class string, is_psychotropic boolean"


def test_measures_and_outcome_of_worked_patients(spark):
    # Made-up patients: A is treated in both years, B only takes another drug, C has no usable date.
    dispensings = spark.createDataFrame(
        [("A", 2023, "opioid", True), ("A", 2023, "opioid", True), ("A", 2024, "z_drug", True), ("B", 2023, "other", False),
         ("C", None, "opioid", True), (None, 2023, "opioid", True), (PLACEHOLDER, 2023, "opioid", True)], DISPENSINGS)
    cases = spark.sql("""SELECT * FROM VALUES ('A', date'2023-03-15'), ('A', date'2023-03-15'), ('A', date'2023-05-15'),
                         ('A', date'2024-01-15'), ('B', date'2024-01-15'), ('A', null) AS t(patient_id, presentation_date)""")
    rows = {(r.patient_id, r.year): r for r in rk.patient_years(cases, dispensings, [2023, 2024]).collect()}
    assert set(rows) == {("A", 2023), ("A", 2024)}
    first, second = rows["A", 2023], rows["A", 2024]
    assert (first.opioid, first.z_drug, first.poisoned_months, first.was_poisoned) == pytest.approx((math.log(3), 0.0, math.log(3), True))
    assert (second.opioid, second.z_drug, second.poisoned_months, second.was_poisoned) == pytest.approx((0.0, math.log(2), math.log(2), False))


def test_weights_are_where_the_penalised_likelihood_is_flat(spark):
    rng = random.Random(3)
    people = []
    for i in range(400):
        x = [math.log1p(rng.choice([0, 0, 1, 2, 9])) for _ in rk.MEASURES]
        people.append((f"P{i}", *x, rng.random() < 1 / (1 + math.exp(3 - x[0] - 2 * x[6]))))
    columns = ", ".join(["patient_id string", *[f"{m} double" for m in rk.MEASURES], "was_poisoned boolean"])
    table = spark.createDataFrame(people, columns)
    weights = rk.fit_risk(rk.alike_patients(table))
    scores = {r.patient_id: r.score for r in rk.risk_scores(table, weights).collect()}
    for k in range(len(weights)):
        slope = weights[k] + sum((scores[p[0]] - p[-1]) * (1.0 if k == 0 else p[k]) for p in people)
        assert abs(slope) < 1e-7
    assert not rk.fit_risk(rk.alike_patients(table.limit(0))).any()
    tenths = rk.poisoned_by_tenth(rk.risk_scores(table, weights)).collect()
    assert sum(r.n_patients for r in tenths) == 400 and sum(r.n_poisoned for r in tenths) == sum(p[-1] for p in people)


def test_scores_of_whole_tables(spark, sf001, tmp_path):
    scores = st.poisoning_risk_scores(spark, sf001, str(tmp_path))
    assert scores.columns == ["patient_id", "score", "was_poisoned"]
    assert scores.count() == scores.select("patient_id").distinct().count() > 0
    assert scores.filter("score is null or score <= 0 or score >= 1").count() == 0
