"""A patient holding a third of all dispensings: results still equal a brute-force computation."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from toxsurv.operators import dispensings as dp
from toxsurv.operators import utilisation as ut
from toxsurv.operators import visits as vs

CODES = ["N05BA12", "N05CF01", "N02AA01", "A02BC01", "n06ab06 ", None]


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up ids and dispensings: patient HOT has a third of the rows, spread over 2019-2023.
    rng = random.Random(7)
    rx, visits = [], []
    others = [f"P{i:03d}" for i in range(60)]
    start = dt.date(2019, 1, 1)
    for i in range(3000):
        pid = "HOT" if i % 3 == 0 else rng.choice(others)
        day = start + dt.timedelta(days=rng.randrange(0, 5 * 365))
        rx.append((pid, day.strftime("%Y/%m/%d 00:00:00"), rng.choice(CODES), f"{rng.randint(1, 30)}"))
    for pid in ["HOT"] * 40 + others[:20]:
        y, m = rng.randint(2019, 2024), rng.randint(1, 12)
        visits.append((pid, f"{y}{m:02d}", "T424X2A"))
    rx_df = spark.createDataFrame(rx, "patient_id string, dispensing_date string, atc_code string, ddd string")
    rx_df = rx_df.withColumn("prescription_date", F.col("dispensing_date"))
    visit_df = spark.createDataFrame(visits, "patient_id string, year_month string, diagnosis_code_primary string")
    return rx, visits, dp.parse_dispensings(rx_df.repartition(5)), vs.case_cohort(visit_df)


def _class(code):
    clean = (code or "").strip().upper()
    return {"N05BA12": "benzodiazepine", "N05CF01": "z_drug", "N02AA01": "opioid",
            "N06AB06": "antidepressant"}.get(clean, "other")


def test_gap_definition_matches_brute_force(skewed):
    rx, _, parsed, _ = skewed
    enriched = dp.enrich_dispensings(parsed, parsed=True)
    out = {(r["patient_id"], r["drug_class"], r["year"]): r for r in ut.chronic_users_by_gap(enriched).collect()}
    groups = {}
    for pid, text, code, _ in rx:
        day = dt.datetime.strptime(text, "%Y/%m/%d 00:00:00").date()
        groups.setdefault((pid, code, day.year), []).append(day)
    hot = [k for k in out if k[0] == "HOT"]
    assert hot
    for (pid, cls, year), r in out.items():
        days = sorted(d for (p, code, y), ds in groups.items() if p == pid and y == year
                      and _enriched_class(code) == cls for d in ds)
        gaps = [(b - a).days for a, b in zip(days, days[1:])]
        assert r["n_prescriptions"] == len(days)
        assert r["max_gap_days"] == (max(gaps) if gaps else None)


def _enriched_class(code):
    """Class of a code used exactly as given, for the codes in this test."""
    return {"N05BA12": "benzodiazepine", "N05CF01": "z_drug", "N02AA01": "opioid"}.get(
        code, "non_psychotropic")
