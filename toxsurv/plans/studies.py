"""End-to-end studies that write their tables and return the headline table.

Outputs go under ``<output root>/<dataset>/<study>/`` where the output root is ``spark.toxsurv.output.dir`` (or a
folder under ``spark.checkpoint.dir``) and ``<dataset>`` tells input folders apart by their whole path. The loads
publish the processed tables there, so that readers always see one whole version of each. Every run of a study writes
its results to a folder of its own, so earlier results stay readable and never mix with new ones; each study then reads
back what it wrote, which cuts the lineage before the small result tables are derived.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from toxsurv.functions.cleaning import age_group, month_year, parse_timestamp, safe_pct
from toxsurv.operators import dispensings as dp
from toxsurv.operators import follow_up as fu
from toxsurv.operators import linkage as lk
from toxsurv.operators import matching as mt
from toxsurv.operators import profiles as pf
from toxsurv.operators import risk as rk
from toxsurv.operators import trends as tr
from toxsurv.operators import utilisation as ut
from toxsurv.operators import visits as vs
from toxsurv.plans import inputs as inp
from toxsurv.plans import queries as q
from toxsurv.session import output_dir
from toxsurv.sources import tables
from toxsurv.sources.extracts import VISIT_COLUMNS, read_dispensing_csvs, read_visit_csv
from toxsurv.sources.published import publish
from toxsurv.sources.staging import read_staged, write_table
from toxsurv.streaming.facility_alerts import run_facility_alerts


def study_dir(spark: SparkSession, data_dir: str, study: str, out_root: str | None = None) -> str:
    root = out_root or output_dir(spark)
    whole = os.path.normpath(data_dir)
    dataset = f"{os.path.basename(whole) or 'data'}-{hashlib.sha256(whole.encode()).hexdigest()[:12]}"
    return f"{root}/{dataset}/{study}"


def run_dir(spark: SparkSession, data_dir: str, study: str, out_root: str | None = None) -> str:
    """A new folder for one run of a study; the names of a study's runs sort by time."""
    return f"{study_dir(spark, data_dir, study, out_root)}/run-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def _years_by_group(annual: DataFrame, group_cols: list[str]) -> dict[tuple, list[int]]:
    """The years of each group of a written annual table (a handful of groups, each bounded by the calendar)."""
    rows = annual.groupBy(*group_cols).agg(F.array_sort(F.collect_set("year")).alias("years")).collect()
    return {tuple(r[c] for c in group_cols): list(r["years"]) for r in rows}


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return read_staged(spark, path)


# ---- loads ----------------------------------------------------------------------------------------------

PROCESSED_VISIT_COLUMNS = [*VISIT_COLUMNS, "year", "month", "is_intoxication", "drug_class", "intent", "age_group"]


def processed_visits(visits: DataFrame) -> DataFrame:
    """Visits with missing markers nulled, month parts, basic poisoning labels and age group."""
    string_cols = [f.name for f in visits.schema.fields if f.dataType.simpleString() == "string"]
    cleaned = vs.null_missing_markers(visits, string_cols)
    labelled = vs.add_month_parts(vs.label_poisoning_basic(cleaned))
    return labelled.withColumn("age_group", age_group("age_years")).select(*PROCESSED_VISIT_COLUMNS)


def visits_table(spark: SparkSession, data_dir: str, out_root: str | None = None) -> str:
    """Where the processed visits of a data folder are published."""
    return study_dir(spark, data_dir, "processed/ed_visits", out_root)


def dispensings_table(spark: SparkSession, data_dir: str, out_root: str | None = None) -> str:
    """Where the processed dispensings of a data folder are published, by year."""
    return study_dir(spark, data_dir, "processed/dispensings", out_root)


def visit_load(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Load raw visits, label them and publish the processed visit table; a rerun replaces it."""
    return publish(processed_visits(tables.read_visits(spark, data_dir)), visits_table(spark, data_dir, out_root))


STAGED_DISPENSING_COLUMNS = [
    "patient_id", "age_years", "sex", "prescription_date", "dispensing_date", "atc_code", "drug_name",
    "prescriber_type_code", "prescriber_type_desc", "ddd", "extract_file", "year_month", "year", "month",
    "is_benzodiazepine", "is_z_drug", "is_opioid", "is_antidepressant", "is_stimulant", "is_psychotropic",
    "days_to_dispense", "drug_class",
]


def processed_dispensings(dispensings: DataFrame) -> DataFrame:
    """Dispensings of all extracts with parsed dates and doses, month parts, class flags and dispensing delay."""
    return dp.enrich_dispensings(dispensings).select(*STAGED_DISPENSING_COLUMNS)


def dispensing_load(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stack all extracts, parse and label, and publish the table partitioned by dispensing year; a rerun replaces it.

    Monthly counts are published beside it, from what was written.
    """
    table = dispensings_table(spark, data_dir, out_root)
    staged = publish(processed_dispensings(tables.read_dispensings(spark, data_dir)), table, ["year"])
    publish(ut.monthly_prescription_counts(staged), f"{table}_monthly")
    return staged


FIRST_EXTRACT = "pharma_synthetic.csv"


def dispensing_revisions(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish the processed dispensings anew with each extract file, and report how each one revises earlier years.

    Extracts arrive in the order of their names, ``FIRST_EXTRACT`` before all others. Each is a delivery of its own in the
    published table, so delivering a file again replaces its rows. One row for each extract and year it adds rows to.
    """
    table = study_dir(spark, data_dir, "processed/dispensings_by_delivery", out_root)
    raw = tables.read_dispensings(spark, data_dir)
    names = sorted((row[0] for row in raw.select("extract_file").distinct().collect()), key=lambda name: (name != FIRST_EXTRACT, name))
    current = processed_dispensings(raw.limit(0))
    for name in names:
        current = publish(processed_dispensings(raw.filter(F.col("extract_file") == name)), table, ["year"], delivery=name)
    place = F.array_position(F.array(*map(F.lit, names)).cast("array<string>"), F.col("extract_file")).cast("int")
    added = current.groupBy("extract_file", "year").agg(F.count("*").alias("n_added"), F.sum("ddd").alias("_ddd")).withColumn("delivery", place)
    so_far = Window.partitionBy("year").orderBy("delivery")
    rows = added.withColumn("n_published", F.sum("n_added").over(so_far)).withColumn("total_ddd", F.coalesce(F.sum("_ddd").over(so_far), F.lit(0.0)))
    return rows.select("extract_file", "year", "delivery", "n_added", "n_published", "total_ddd",
                       safe_pct("n_added", F.nullif(F.col("n_published") - F.col("n_added"), F.lit(0))).alias("pct_added"))


YEARLY_COUNTS = ["n_visits", "n_cases", "n_linked", "n_dispensings", "n_psychotropic"]


def yearly_account(visits: DataFrame, linked: DataFrame, dispensings: DataFrame) -> DataFrame:
    """What arrived per year: visits, cases and linked cases, dispensings, and doses; null for unreadable dates.

    ``visits`` are the visit groups with their ``n_visits``. ``linked`` holds every case once, linked or not.
    """
    per_visit = visits.groupBy("year").agg(F.sum("n_visits").alias("n_visits"))
    per_case = linked.groupBy("year").agg(F.count("*").alias("n_cases"), F.count_if("had_prior_rx").alias("n_linked"))
    per_rx = dispensings.groupBy("year").agg(
        F.count("*").alias("n_dispensings"), F.count_if("is_psychotropic").alias("n_psychotropic"), F.sum("ddd").alias("total_ddd"))
    both = per_visit.unionByName(per_case, allowMissingColumns=True).unionByName(per_rx, allowMissingColumns=True)
    return both.groupBy(F.col("year").cast("int").alias("year")).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in YEARLY_COUNTS],
        F.coalesce(F.sum("total_ddd"), F.lit(0.0)).alias("total_ddd"))


def extracts_to_study(spark: SparkSession, visit_files: list[str], dispensing_files: list[str], out_dir: str,
                      lookup: DataFrame | None = None, n_years: int = 3) -> DataFrame:
    """From CSV extracts to the study's results: publishes both processed tables, then all results drawn from them.

    ``visit_files`` and ``dispensing_files`` are CSV files, or folders of that name with the parts of a large extract.
    ``lookup`` holds an urban flag for each municipality; without it every residence type is ``Unknown``. The tables appear
    under ``out_dir``: ``ed_visits``, ``dispensings`` (by year), ``case_linkage``, ``poisoning_trends``,
    ``mental_health_trends``, ``stratified_trends`` and ``yearly_account``, which is also the result: one row per year.
    A rerun replaces them; until a table is whole, readers see the one before.

    The visits are read twice: for the ``cases`` and for the ``visit_groups``, two small tables that all results come from.
    """
    visits = publish(processed_visits(read_visit_csv(spark, visit_files)), f"{out_dir}/ed_visits")
    dispensings = publish(processed_dispensings(read_dispensing_csvs(spark, dispensing_files)), f"{out_dir}/dispensings", ["year"])
    cases = publish(vs.case_cohort(visits).select("year", *q.CASE_COLUMNS), f"{out_dir}/cases")
    linked = lk.link_prior_dispensings(cases, dispensings)
    linked = publish(linked.select("year", *q.LINK_COLUMNS), f"{out_dir}/case_linkage")
    strata = tr.visit_groups(inp.with_strata(visits, lookup), list(inp.STRATUM_DIMENSIONS.values()))
    strata = publish(strata, f"{out_dir}/visit_groups")
    publish(tr.poisoning_trends(strata, n_years, weight="n_visits"), f"{out_dir}/poisoning_trends")
    publish(tr.mental_health_trends(strata, n_years, weight="n_visits"), f"{out_dir}/mental_health_trends")
    per_year = tr.stratum_year_counts(strata, inp.STRATUM_DIMENSIONS, weight="n_visits")
    publish(tr.stratified_trends(per_year), f"{out_dir}/stratified_trends")
    return publish(yearly_account(strata, linked, dispensings), f"{out_dir}/yearly_account")


# ---- trends ---------------------------------------------------------------------------------------------

TREND_STUDY_COLUMNS = ["analysis", "scope", "class", "total_cases", "mean_cases", "mean_yoy_growth", "cagr", "rank"]


def trend_study(spark: SparkSession, data_dir: str, out_root: str | None = None, n_years: int = 3) -> DataFrame:
    """Poisoning trends by drug class (all and admitted) and mental-health trends by class.

    Writes the class-by-year count matrix and the summary table per analysis and scope.
    """
    base = run_dir(spark, data_dir, "trend_study", out_root)
    ev = inp.enriched_visits(spark, data_dir)
    annual = _write_and_read(spark, tr.visit_trend_annual(ev), f"{base}/annual_counts")
    metrics = tr.trend_metrics(annual, "class", n_years, group_cols=["analysis", "scope"])
    summary = _write_and_read(spark, tr.trend_summary(metrics, "class", ["analysis", "scope"]), f"{base}/summary")
    years = _years_by_group(annual, ["analysis", "scope"])
    for analysis, scope in (("poisoning", "all"), ("poisoning", "admitted"), ("mental_health", "all")):
        part = annual.filter((F.col("analysis") == analysis) & (F.col("scope") == scope))
        write_table(tr.class_year_matrix(part, "class", years=years.get((analysis, scope), [])),
                    f"{base}/matrix_{analysis}_{scope}")
        write_table(summary.filter((F.col("analysis") == analysis) & (F.col("scope") == scope)),
                    f"{base}/summary_{analysis}_{scope}")
    return summary.select(*TREND_STUDY_COLUMNS)


STRATUM_COLUMNS = ["dimension", "stratum", "n_years", "total_cases", "mean_cases", "mean_yoy_growth"]


def stratified_study(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Trends per stratum (sex, age group, residence type) and per facility, with their spread and leaders.

    Writes one trend table per dimension, the facility heterogeneity and the fastest-growing rows.
    """
    base = run_dir(spark, data_dir, "stratified_study", out_root)
    counts = tr.stratum_year_counts(
        inp.stratified_visits(spark, data_dir), {**inp.STRATUM_DIMENSIONS, **inp.FACILITY_DIMENSION})
    counts = _write_and_read(spark, counts, f"{base}/stratum_year_counts")
    rows = _write_and_read(spark, q.stratified_rows(counts).select(*STRATUM_COLUMNS), f"{base}/stratum_trends")
    for dim in [*inp.STRATUM_DIMENSIONS, *inp.FACILITY_DIMENSION]:
        write_table(rows.filter(F.col("dimension") == dim), f"{base}/trends_{dim}")
    facilities = rows.filter(F.col("dimension") == "facility_id")
    write_table(tr.facility_heterogeneity(facilities), f"{base}/facility_heterogeneity")
    ev = inp.enriched_visits(spark, data_dir)
    write_table(tr.fastest_growing(q._fastest_candidates(ev, rows)), f"{base}/fastest_growing")
    return rows


# ---- linkage --------------------------------------------------------------------------------------------

LINKAGE_METRICS = [
    "n_cases", "n_linked", "n_unlinked", "pct_linked", "n_benzo_linked", "pct_benzo_of_linked", "n_opioid_linked",
    "pct_opioid_of_linked", "mean_prior_rx_linked", "n_case_patients", "n_with_rx", "n_without_rx", "pct_with_rx",
]


def linkage_study(spark: SparkSession, data_dir: str, out_root: str | None = None,
                  lookback_days: int = 365) -> DataFrame:
    """Link cases to prior-year dispensings and report the linkage metrics as (metric, value) rows.

    Loads the dispensings first, so that all results come from the processed table. Writes the cases, the per-case linkage
    table, the annual DDD summary, user types and their distribution.
    """
    base = run_dir(spark, data_dir, "linkage_study", out_root)
    cases = _write_and_read(spark, inp.cases(spark, data_dir).select(*q.CASE_COLUMNS), f"{base}/cases")
    staged = dispensing_load(spark, data_dir, out_root)
    linked = lk.link_prior_dispensings(cases, staged, lookback_days)
    linked = _write_and_read(spark, linked.select(*q.LINK_COLUMNS), f"{base}/case_linkage")
    prepared = dp.prepare_dispensings(staged, parsed=True)
    write_table(ut.annual_ddd_summary(prepared), f"{base}/annual_ddd_summary")
    types = _write_and_read(spark, ut.user_types(prepared), f"{base}/user_types")
    write_table(ut.user_type_distribution(types), f"{base}/user_type_distribution")
    summary = lk.linkage_summary(linked)
    overlap = lk.patient_overlap(cases, types)  # every patient with a dispensing has a user type
    both = summary.select(F.struct(*summary.columns).alias("s")).unionByName(
        overlap.select(F.struct(*overlap.columns).alias("o")), allowMissingColumns=True
    ).agg(F.first("s", ignorenulls=True).alias("s"), F.first("o", ignorenulls=True).alias("o"))
    wide = both.select(*[F.col(f"s.{c}").cast("double").alias(c) for c in summary.columns],
                       *[F.col(f"o.{c}").cast("double").alias(c) for c in overlap.columns])
    return wide.unpivot([], LINKAGE_METRICS, "metric", "value")


def matched_case_control(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Poisoned patients beside never-poisoned controls, with the earlier treatment of both; writes the odds ratios."""
    base, turns = run_dir(spark, data_dir, "matched_case_control", out_root), count()
    matched = mt.match_controls(inp.visits(spark, data_dir), lambda df: _write_and_read(spark, df, f"{base}/matching/{next(turns)}"))
    treated = _write_and_read(spark, mt.with_earlier_treatment(matched, inp.prepared_dispensings(spark, data_dir)), f"{base}/pairs")
    write_table(mt.matched_odds_ratios(treated), f"{base}/odds_ratios")
    return treated


def facility_alert_stream(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Read the visit table as a stream of deliveries and publish the facility alerts after each."""
    visits = tables.read_visits(spark, data_dir)
    return run_facility_alerts(spark, tables.table_path(data_dir, tables.VISITS),
                               run_dir(spark, data_dir, "facility_alert_stream", out_root), visits.schema)


def poisoning_risk_scores(spark: SparkSession, data_dir: str, out_root: str | None = None, year: int = 2024) -> DataFrame:
    """Score the patients treated in ``year`` by the risk of a poisoning in the next, as learned from the year before.

    Writes the fitted weights, and how many patients of each tenth by score were poisoned.
    """
    out = run_dir(spark, data_dir, "poisoning_risk_scores", out_root)
    rows = _write_and_read(spark, rk.patient_years(inp.cases(spark, data_dir), inp.prepared_dispensings(spark, data_dir), [year - 1, year]),
                           f"{out}/patient_years")
    weights = rk.fit_risk(_write_and_read(spark, rk.alike_patients(rows.filter(F.col("year") == year - 1)), f"{out}/alike"))
    named = [(name, float(w)) for name, w in zip(["intercept", *rk.MEASURES], weights, strict=True)]
    write_table(spark.createDataFrame(named, "measure string, weight double"), f"{out}/weights")
    scores = _write_and_read(spark, rk.risk_scores(rows.filter(F.col("year") == year), weights), f"{out}/scores")
    write_table(rk.poisoned_by_tenth(scores), f"{out}/tenths")
    return scores


def concurrent_treatment(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Patients who take two psychotropic classes at once, per year; writes the treatment episodes."""
    base = run_dir(spark, data_dir, "concurrent_treatment", out_root)
    episodes = fu.treatment_episodes(inp.prepared_dispensings(spark, data_dir))
    return fu.concurrent_treatment(_write_and_read(spark, episodes, f"{base}/treatment_episodes"))


# ---- flagship trends and quality reports ----------------------------------------------------------------


def poisoning_trends(spark: SparkSession, data_dir: str, out_root: str | None = None, n_years: int = 3) -> DataFrame:
    """Ranked poisoning trends by drug class for all and admitted visits; writes the count matrix per scope."""
    base = run_dir(spark, data_dir, "poisoning_trends", out_root)
    annual = _write_and_read(spark, tr.scoped_annual_counts(inp.enriched_visits(spark, data_dir)),
                             f"{base}/annual_counts")
    years = _years_by_group(annual, ["scope"])
    for scope in ("all", "admitted"):
        write_table(tr.class_year_matrix(annual.filter(F.col("scope") == scope), "drug_class",
                                         years=years.get((scope,), [])), f"{base}/matrix_{scope}")
    metrics = tr.trend_metrics(annual, "drug_class", n_years, group_cols=["scope"])
    return tr.trend_summary(metrics, "drug_class", ["scope"])


def visit_quality_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Rows failing each visit check; rows whose month cannot be read go, unchanged, to a quarantine table."""
    base = run_dir(spark, data_dir, "visit_quality", out_root)
    visits = tables.read_visits(spark, data_dir)
    write_table(visits.filter(month_year("year_month").isNull()), f"{base}/quarantine_bad_month")
    return pf.visit_quality_report(visits)


def dispensing_quality_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Rows failing each dispensing check; rows without a readable dispensing date go to quarantine."""
    base = run_dir(spark, data_dir, "dispensing_quality", out_root)
    rx = tables.read_dispensings(spark, data_dir)
    write_table(rx.filter(parse_timestamp("dispensing_date").isNull()), f"{base}/quarantine_bad_dispensing_date")
    return pf.dispensing_quality_report(rx)
