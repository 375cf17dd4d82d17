"""Small worked tables for trends, chronic-use definitions and the lookback window."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from toxsurv.operators import dispensings as dp
from toxsurv.operators import trends as tr
from toxsurv.operators import utilisation as ut

# Cases per group in 2023, 2024, 2025 (0 means no rows that year).
GROUPS = {"a": [100, 110, 121], "b": [0, 5, 10], "c": [4, 0, 2], "d": [0, 0, 3]}


def _case_rows(spark, extra_years=()):
    rows = []
    for g, counts in GROUPS.items():
        for year, n in zip((2023, 2024, 2025), counts):
            rows += [(g, year, True, True)] * n
    for g, year in extra_years:
        rows.append((g, year, True, True))
    return spark.createDataFrame(rows, "drug_class string, year int, is_intoxication boolean, is_admitted boolean")


def test_trend_metrics_and_summary(spark):
    enriched = _case_rows(spark)
    metrics = {r["drug_class"]: r for r in tr.trend_metrics(tr.annual_counts(enriched)).collect()}
    assert metrics["a"]["total_cases"] == 331
    assert metrics["a"]["mean_cases"] == pytest.approx(110.333, abs=1e-3)
    assert metrics["a"]["yoy_growth"] == pytest.approx([10.0, 10.0])
    assert metrics["a"]["cagr"] == pytest.approx(10.0)
    assert metrics["b"]["yoy_growth"][0] is None and metrics["b"]["yoy_growth"][1] == pytest.approx(100.0)
    assert metrics["b"]["mean_yoy_growth"] == pytest.approx(100.0) and metrics["b"]["cagr"] == 0.0
    assert metrics["c"]["mean_yoy_growth"] == pytest.approx(-100.0)
    assert metrics["c"]["cagr"] == pytest.approx(-29.289, abs=1e-3)
    assert metrics["d"]["mean_yoy_growth"] is None and metrics["d"]["mean_cases"] == pytest.approx(1.0)
    summary = tr.trend_summary(tr.trend_metrics(tr.annual_counts(enriched))).orderBy("rank").collect()
    assert [r["drug_class"] for r in summary] == ["b", "a", "c", "d"]
    assert summary[1]["mean_cases"] == 110.3 and summary[2]["cagr"] == -29.3


def test_trend_window_is_last_years_of_table(spark):
    # An old year outside the last three changes nothing; a single kept year gives growth 0.
    enriched = _case_rows(spark, extra_years=[("a", 2019)])
    metrics = {r["drug_class"]: r for r in tr.trend_metrics(tr.annual_counts(enriched)).collect()}
    assert (metrics["a"]["first_year"], metrics["a"]["n_years"]) == (2023, 3)
    one = spark.createDataFrame([("x", 2020, True)] * 3, "drug_class string, year int, is_intoxication boolean")
    m = tr.trend_metrics(tr.annual_counts(one)).collect()[0]
    assert (m["mean_yoy_growth"], m["cagr"], m["yoy_growth"]) == (0.0, 0.0, [])


def test_stratified_trends_and_heterogeneity(spark):
    rows = []
    for g, counts in GROUPS.items():
        for year, n in zip((2023, 2024, 2025), counts):
            rows += [(g, year, True)] * n
    rows.append(("e", 2024, False))
    df = spark.createDataFrame(rows, "facility_id string, year int, is_intoxication boolean")
    counts = tr.stratum_year_counts(df, {"facility_id": "facility_id"})
    strata = {r["stratum"]: r for r in tr.stratified_trends(counts).collect()}
    assert strata["a"]["mean_cases"] == pytest.approx(110.333, abs=1e-3)
    assert strata["b"]["mean_cases"] == 7.5 and strata["b"]["mean_yoy_growth"] == pytest.approx(100.0)
    assert strata["c"]["mean_cases"] == 3.0 and strata["c"]["mean_yoy_growth"] == pytest.approx(-50.0)
    assert strata["d"]["mean_cases"] == 3.0 and strata["d"]["mean_yoy_growth"] == 0.0
    assert (strata["e"]["n_years"], strata["e"]["total_cases"], strata["e"]["mean_cases"],
            strata["e"]["mean_yoy_growth"]) == (0, 0, None, 0.0)
    facilities = tr.stratified_trends(counts, only_with_cases=True)
    assert facilities.count() == 4
    het = tr.facility_heterogeneity(facilities).collect()[0]
    assert het["sd_growth"] == pytest.approx(54.1, abs=0.05)
    assert het["range_growth"] == pytest.approx(150.0) and het["is_substantial"] is True
    single = tr.facility_heterogeneity(facilities.filter(F.col("stratum") == "a")).collect()[0]
    assert (single["sd_growth"], single["range_growth"], single["is_substantial"]) == (None, None, False)


CHRONIC_DATES = {
    "p1": ["2023-01-01", "2023-01-31", "2023-03-02", "2023-04-01"],
    "p2": ["2023-01-01", "2023-01-02", "2023-01-03", "2023-01-04"],
    "p3": ["2020-01-01", "2021-01-01", "2022-01-01", "2023-01-01"],
    "p4": ["2023-01-01", "2023-04-01"],
    "p5": ["2023-01-01", "2023-01-02", "2023-01-03", "2023-12-01"],
}
# patient: (by rate, over all time, by patient-year, by gap within the year)
CHRONIC_EXPECTED = {
    "p1": (True, True, True, True),
    "p2": (False, False, True, True),
    "p3": (False, True, False, False),
    "p4": (True, False, False, False),
    "p5": (True, True, True, False),
}


@pytest.fixture(scope="module")
def chronic_dispensings(spark):
    rows = [(p, d.replace("-", "/") + " 00:00:00", "N05BA12", "10") for p, ds in CHRONIC_DATES.items() for d in ds]
    raw = spark.createDataFrame(rows, "patient_id string, dispensing_date string, atc_code string, ddd string")
    return raw.withColumn("prescription_date", F.col("dispensing_date"))


def test_chronic_definitions_differ(chronic_dispensings):
    enriched = dp.enrich_dispensings(chronic_dispensings)
    prepared = dp.prepare_dispensings(chronic_dispensings)
    by_rate = {r["patient_id"]: r["is_chronic"] for r in ut.chronic_users_by_rate(enriched).collect()}
    overall = {r["patient_id"]: r["user_type"] == "Chronic" for r in ut.user_types(prepared).collect()}
    gap_rows = ut.chronic_users_by_gap(enriched).collect()
    by_gap = {p: any(r["is_chronic"] for r in gap_rows if r["patient_id"] == p) for p in CHRONIC_DATES}
    years = enriched.groupBy("patient_id", "year").count().collect()
    by_year = {p: any(r["count"] >= 4 for r in years if r["patient_id"] == p) for p in CHRONIC_DATES}
    for p, (rate, allt, year, gap) in CHRONIC_EXPECTED.items():
        assert (by_rate[p], overall[p], by_year[p], by_gap[p]) == (rate, allt, year, gap), p
    spans = {r["patient_id"]: r["span_days"] for r in ut.chronic_users_by_rate(enriched).collect()}
    assert spans == {"p1": 90, "p2": 3, "p3": 1096, "p4": 90, "p5": 334}
    py = {r["user_type"]: r for r in ut.chronic_patient_years(enriched).collect()}
    assert py["chronic"]["n_patient_years"] == 3 and py["sporadic"]["n_patient_years"] == 5
    assert py["chronic"]["pct_patient_years"] == pytest.approx(37.5)


def test_gap_with_repeated_days(spark):
    rows = [("p", "2023/01/01", "N05BA12")] * 2 + [("q", "2023/05/01", "N05BA12")]
    df = spark.createDataFrame(rows, "patient_id string, dispensing_date string, atc_code string").withColumn(
        "prescription_date", F.col("dispensing_date"))
    out = {r["patient_id"]: r["max_gap_days"] for r in ut.chronic_users_by_gap(dp.enrich_dispensings(df)).collect()}
    assert out == {"p": 0, "q": None}


@pytest.fixture(scope="module")
def lookback_inputs(spark):
    # One patient with two identical visits in June 2023, one patient without dispensings, one placeholder id.
    visits = spark.createDataFrame([
        ("P1", "202306", "T424X1A"), ("P1", "202306", "T424X1A"), ("P2", "202306", "T424X1A"),
        ("MB-" + "0" * 64, "202306", "T424X1A"), ("P1", "2023", "T424X1A"),
    ], "patient_id string, year_month string, diagnosis_code_primary string")
    rx = spark.createDataFrame([
        ("P1", "2022/06/14 00:00:00", "N02AA01", "10"),
        ("P1", "2022/06/15 00:00:00", "N05CF01", "20"),
        ("P1", "2023/06/14 00:00:00", "A02BC01", "5"),
        ("P1", "2023/06/15 00:00:00", "N05BA12", "30"),
        ("MB-" + "0" * 64, "2023/06/01 00:00:00", "N05BA12", "30"),
    ], "patient_id string, dispensing_date string, atc_code string, ddd string")
    from toxsurv.operators import visits as vs
    return vs.case_cohort(visits), dp.parse_dispensings(rx.withColumn("prescription_date", F.col("dispensing_date")))


def test_rates(spark):
    df = spark.createDataFrame([(2023, "202301", "benzodiazepine", 3_650_000.0, "p", dt.datetime(2023, 1, 1))],
                               "year int, year_month string, drug_class string, ddd double, patient_id string, "
                               "dispensing_date timestamp_ntz")
    assert ut.annual_ddd_summary(df).collect()[0]["ddd_per_1000_day"] == pytest.approx(1.0)
    month = df.withColumn("ddd", F.lit(300_000.0))
    assert ut.monthly_ddd_rates(month).collect()[0]["ddd_per_1000_per_day"] == pytest.approx(1.0)


def test_stratified_trends_match_brute_force_on_random_counts(spark):
    import random
    rng = random.Random(11)
    rows = []
    for dim in ("sex", "facility_id"):
        for stratum in ("s1", "s2", "s3", "s4", "s5"):
            for year in [None, *range(2017, 2026)]:
                if rng.random() < 0.6:
                    rows.append((dim, stratum, year, rng.choice([0, 0, 1, 2, 5, 9])))
    counts = spark.createDataFrame(rows, "dimension string, stratum string, year int, n_cases long")
    got = {(r["dimension"], r["stratum"]): r for r in tr.stratified_trends(counts).collect()}
    assert len(got) == len({(d, s) for d, s, _, _ in rows})
    for (dim, stratum), r in got.items():
        years = sorted((y, n) for d, s, y, n in rows if (d, s) == (dim, stratum) and y is not None and n > 0)[-3:]
        assert r["n_years"] == len(years)
        assert r["total_cases"] == sum(n for _, n in years)
        assert r["mean_cases"] == (pytest.approx(sum(n for _, n in years) / len(years)) if years else None)
        yoys = [(b[1] - a[1]) / a[1] * 100 for a, b in zip(years, years[1:])]
        assert r["mean_yoy_growth"] == pytest.approx(sum(yoys) / len(yoys) if len(years) > 1 else 0.0)
    with_cases = tr.stratified_trends(counts, only_with_cases=True).collect()
    assert {(r["dimension"], r["stratum"]) for r in with_cases} == {k for k, r in got.items() if r["n_years"] > 0}
