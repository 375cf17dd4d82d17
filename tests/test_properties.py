"""Properties that hold for any input: row counts, bounds, monotonicity and partition independence."""

import pytest
from pyspark.sql import functions as F
from toxsurv.operators import trends as tr
from toxsurv.operators import utilisation as ut
from toxsurv.plans import inputs as inp


def test_admitted_counts_never_exceed_all(spark, sf001):
    scoped = tr.scoped_annual_counts(inp.enriched_visits(spark, sf001))
    wide = scoped.groupBy("drug_class", "year").pivot("scope", ["all", "admitted"]).agg(F.first("n_cases"))
    assert wide.filter(F.coalesce(F.col("admitted"), F.lit(0)) > F.col("all")).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_one_pass_visit_trends_equal_separate_analyses(spark, data_root, dataset):
    ev = inp.enriched_visits(spark, f"{data_root}/{dataset}")
    poisoning = tr.scoped_annual_counts(ev).select(
        F.lit("poisoning").alias("analysis"), "scope", F.col("drug_class").alias("class"), "year", "n_cases")
    mental = tr.annual_counts(ev, "mental_health_class", "is_mental_health").select(
        F.lit("mental_health").alias("analysis"), F.lit("all").alias("scope"),
        F.col("mental_health_class").alias("class"), "year", "n_cases")
    separate = sorted(tuple(r) for r in poisoning.unionByName(mental).collect())
    assert sorted(tuple(r) for r in tr.visit_trend_annual(ev).collect()) == separate
    assert len(separate) > 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_visit_groups_give_the_trends_of_their_visits(spark, data_root, dataset):
    """Also for visits without a month, class, sex or residence, and for repeated ones."""
    strata = inp.stratified_visits(spark, f"{data_root}/{dataset}")
    strata = strata.unionByName(strata.filter("year = 2020"))
    groups = tr.visit_groups(strata, list(inp.STRATUM_DIMENSIONS.values()))
    analyses = [tr.poisoning_trends, tr.mental_health_trends, tr.annual_counts,
                lambda df, **weight: tr.stratum_year_counts(df, inp.STRATUM_DIMENSIONS, **weight)]
    for analysis in analyses:
        visits, grouped = (sorted(map(str, df.collect())) for df in (analysis(strata), analysis(groups, weight="n_visits")))
        assert visits == grouped and visits


def test_approximate_patients_within_bounds(spark, sf001):
    enriched = inp.enriched_dispensings(spark, sf001)
    exact = ut.monthly_prescription_counts(enriched)
    approx = ut.approx_monthly_patients(enriched).drop("n_prescriptions")
    joined = exact.join(approx, [exact[k].eqNullSafe(approx[k]) for k in ("year_month", "drug_class")])
    for r in joined.select("n_patients", "approx_patients").collect():
        if r["n_patients"] >= 1000:
            assert abs(r["approx_patients"] - r["n_patients"]) <= 0.05 * r["n_patients"]
        elif r["n_patients"] < 100:
            assert abs(r["approx_patients"] - r["n_patients"]) <= 5
