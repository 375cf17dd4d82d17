"""Trend breaks against an exhaustive search, errors against a direct calculation, and matching of controls."""

import itertools
import math
import random

import numpy as np
import pytest

from toxsurv.operators.breaks import best_cuts, interruption
from toxsurv.operators.visits import label_poisoning_basic
from toxsurv.plans import queries as q
from toxsurv.plans import studies as st


def _exhaustive(counts, least):
    def error(a, b):
        t, y = np.arange(a, b), np.array(counts[a:b], float)
        return float(((y - np.polyval(np.polyfit(t, y, 1), t)) ** 2).sum())

    n, found = len(counts), []
    for k in range(n // least):
        for cuts in itertools.combinations(range(1, n), k):
            bounds = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(bounds, bounds[1:])):
                cost = sum(error(a, b) for a, b in zip(bounds, bounds[1:])) * n / sum(counts) + 3 * k * math.log(n)
                found.append((round(cost, 7), k, cuts))
    return min(found)[2]


def test_best_cuts_equal_exhaustive_search():
    rng = random.Random(2)
    for _ in range(12):
        level, counts = 50, []
        for t in range(26):
            level = rng.choice([5, 50, 120]) if t % 9 == 0 else level
            counts.append(level + rng.randint(-3, 3))
        assert best_cuts(counts, 4) == _exhaustive(counts, 4)
    assert best_cuts([3] * 40) == best_cuts([*range(40)]) == best_cuts([0] * 11 + [9] * 12) == ()
    assert best_cuts([0] * 20 + [100] * 20) == (20,)


def test_errors_of_correlated_months():
    """Made-up series; the covariance is summed over all pairs of months, one by one."""
    rng = np.random.default_rng(1)
    n, at = 40, 17
    y = rng.poisson(20, n) + np.where(np.arange(n) >= at, 8.0, 0)
    x = np.array([[t < at, t * (t < at), t >= at, t * (t >= at)] for t in range(n)], float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    e, inverse = y - x @ beta, np.linalg.inv(x.T @ x)
    middle = sum(max(0, 1 - abs(i - j) / 13) * e[i] * e[j] * np.outer(x[i], x[j]) for i in range(n) for j in range(n))
    months = np.arange(at, n)
    effects = [[-1, -at, 1, at], [0, -1, 0, 1], [-len(months), -months.sum(), len(months), months.sum()]]
    for c, (estimate, error) in zip(np.array(effects, float), interruption(y, at), strict=True):
        assert estimate == pytest.approx(c @ beta) and error == pytest.approx(np.sqrt(c @ inverse @ middle @ inverse @ c))
    assert interruption(y, 1) is None and interruption(y, n - 1) is None


def test_breaks_cover_each_series(spark, sf001):
    rows = q.trend_breaks(spark, sf001).collect()
    totals = {r["drug_class"]: r["n"] for r in q.enrich_visits(spark, sf001).where("is_intoxication and year is not null").groupBy(
        "drug_class").count().withColumnRenamed("count", "n").collect()}
    found = {}
    for r in rows:
        found[r["drug_class"]] = found.get(r["drug_class"], 0) + r["n_cases"]
        assert (r["level_change"] is None) == (r["segment"] == 1)
    assert found == totals
    trend = {r["drug_class"]: r for r in q.interrupted_trend(spark, sf001).collect()}
    effects = q.interruption_effects(spark, sf001).collect()
    assert len(effects) == 3 * len(trend)
    for r in effects:
        if r["effect"] != "excess_cases":
            assert r["estimate"] == pytest.approx(trend[r["drug_class"]][f"{r['effect']}_change"], abs=1e-5)


def test_controls_are_free_and_fit(spark, sf001, scratch_dir):
    """Everyone who could still serve as a control is taken, nobody twice, and partitioning changes nothing."""
    table = spark.read.parquet(f"{sf001}/ed_visits.parquet")
    folder = f"{scratch_dir}/shuffled"
    table.orderBy("diagnosis_desc_primary").repartition(7).write.parquet(f"{folder}/ed_visits.parquet")
    spark.read.parquet(f"{sf001}/dispensings.parquet").write.parquet(f"{folder}/dispensings.parquet")
    rows = st.matched_case_control(spark, sf001, f"{scratch_dir}/matched").collect()
    assert sorted(map(str, rows)) == sorted(map(str, st.matched_case_control(spark, folder, f"{scratch_dir}/matched").collect()))
    controls = [r["control_patient_id"] for r in rows if r["control_patient_id"]]
    assert controls and len(controls) == len(set(controls)) and len(rows) == len({r["case_patient_id"] for r in rows})
    visits = label_poisoning_basic(table).collect()
    poisoned = {v["patient_id"] for v in visits if v["is_intoxication"]}
    groups = {}
    for v in visits:
        if v["patient_id"] and v["patient_id"].strip("MB-0") and v["patient_id"] not in poisoned and v["age_years"] is not None:
            groups.setdefault(((v["year_month"] or "").strip(), v["facility_id"], v["sex_registry"]), {}).setdefault(v["patient_id"], set()).add(v["age_years"])
    bands = {"0-17": (0, 17), "18-34": (18, 34), "35-54": (35, 54), "55-74": (55, 74), "75+": (75, 150)}
    for r in rows:
        low, high = bands[r["age_group"]]
        fit = {p for p, ages in groups.get((r["year_month"], r["facility_id"], r["sex"]), {}).items() if any(low <= a <= high for a in ages)}
        assert r["control_patient_id"] in fit if r["control_patient_id"] else fit <= set(controls)
        assert (r["control_classes"] is None) == (r["control_patient_id"] is None)
