"""Treatment before poisonings, on small worked patients and against plain Python."""

import datetime as dt
import math
import random

import pytest
from toxsurv.operators import follow_up as fu
from toxsurv.operators.visits import case_cohort

VISIT = "patient_id string, year_month string, diagnosis_code_primary string, disposition_code string"
USE = "patient_id string, drug_class string, dispensing_date timestamp_ntz, ddd double, is_psychotropic boolean"


def _cases(spark, rows):
    return case_cohort(spark.createDataFrame([(*row, "1") for row in rows], VISIT))


def _use(spark, rows):
    return spark.createDataFrame([(p, c, dt.datetime.fromisoformat(day) if day else None, ddd, True) for p, c, day, ddd in rows], USE)


def _within_patient(visits, uses):
    """(n_patients, n_on, n_off, days_on, days_off, ratio, standard error) of one class, day by day."""
    first, last = dt.date(2017, 1, 1), dt.date(2025, 12, 31)
    total, patients = (last - first).days + 1, []
    for patient, dates in visits.items():
        on = {d + dt.timedelta(i) for d in uses.get(patient, ()) for i in range(91)}
        on = {d for d in on if first <= d <= last}
        if dates and 0 < len(on) < total:
            patients.append((len(dates), len(on), len(dates & on)))
    n_on = sum(p[2] for p in patients)
    low, high = -20.0, 20.0
    share = lambda r, on: math.exp(r) * on / (math.exp(r) * on + total - on)
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(n * share(middle, on) for n, on, _ in patients) < n_on else (low, middle)
    spread = sum(n * share(low, on) * (1 - share(low, on)) for n, on, _ in patients)
    return (len(patients), n_on, sum(p[0] for p in patients) - n_on, sum(p[1] for p in patients), sum(total - p[1] for p in patients), math.exp(low), spread ** -0.5)


def test_survival_with_ties_and_censoring(spark):
    """Made-up patients followed from January 2025: two return after 2 months, one after 3, two never."""
    cases = _cases(spark, [(p, m, "T424X2A") for p, m in [
        ("A", "202501"), ("A", "202503"), ("B", "202501"), ("B", "202501"), ("B", "202503"), ("B", "202504"), ("C", "202501"), ("C", "202504"),
        ("D", "202501"), ("E", "202511"), ("F", "202512"), (None, "202501")]])
    rows = {r["months"]: tuple(r)[2:] for r in fu.time_to_next_poisoning(cases).where("intent = 'All'").collect()}
    assert len(rows) == 11 and rows[1] == (5, 0, 1.0, 0.0)
    assert rows[2][:2] == (4, 2) and rows[2][2] == pytest.approx(0.5) and rows[2][3] == pytest.approx(0.5 * math.sqrt(2 / (4 * 2)))
    assert rows[3][:2] == (2, 1) and rows[3][2] == pytest.approx(0.25) and rows[11][:2] == (1, 0)
