"""Named queries over a folder of study tables.

Each function takes ``(spark, data_dir)``, reads ``ed_visits``, ``dispensings`` and ``area_lookup`` from
``data_dir`` and returns a lazy DataFrame with the published columns. Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxsurv.operators import breaks as br
from toxsurv.operators import dispensings as dp
from toxsurv.operators import follow_up as fu
from toxsurv.operators import profiles as pf
from toxsurv.operators import trends as tr
from toxsurv.operators import utilisation as ut
from toxsurv.operators import visits as vs
from toxsurv.operators.visits import VISIT_KEY_COLUMNS
from toxsurv.plans import inputs as inp
from toxsurv.sources import tables
from toxsurv.sources.extracts import DISPENSING_COLUMNS

# ---- visit labels ---------------------------------------------------------------------------------------


def flag_poisoning(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.flag_poisoning(inp.visits(spark, data_dir)).select(*VISIT_KEY_COLUMNS, "is_poisoning")


def label_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.label_intent(inp.visits(spark, data_dir)).select(*VISIT_KEY_COLUMNS, "intent")


def label_poisoning_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.label_poisoning_basic(inp.visits(spark, data_dir)).select(
        *VISIT_KEY_COLUMNS, "is_intoxication", "coding_system", "drug_class", "intent")


def label_poisoning_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.label_poisoning_detailed(inp.visits(spark, data_dir)).select(
        *VISIT_KEY_COLUMNS, "is_intoxication", "coding_system", "drug_class")


def label_mental_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.label_mental_health(inp.visits(spark, data_dir)).select(
        *VISIT_KEY_COLUMNS, "is_mental_health", "coding_system", "diagnosis_class")


def enrich_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return inp.enriched_visits(spark, data_dir)


def add_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.add_age_group(inp.visits(spark, data_dir)).select("patient_id", "year_month", "age_years", "age_group")


def case_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return inp.cases(spark, data_dir).select(
        "patient_id", "year_month", "diagnosis_code_primary", "disposition_code", "drug_class", "intent", "year",
        "presentation_date")


def read_area_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return inp.urban_flags(spark, data_dir)


def add_residence_type(spark: SparkSession, data_dir: str) -> DataFrame:
    out = vs.add_residence_type(inp.visits(spark, data_dir), inp.urban_flags(spark, data_dir))
    return out.select("patient_id", "year_month", "residence", "residence_type")


# ---- dispensing labels ----------------------------------------------------------------------------------


def label_atc(spark: SparkSession, data_dir: str) -> DataFrame:
    return dp.label_atc(inp.dispensings(spark, data_dir)).select(
        "patient_id", "atc_code", "drug_name", "is_psychotropic", "drug_class", "group_name")


def label_atc_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dp.label_atc_by_prefix(inp.dispensings(spark, data_dir)).select("patient_id", "atc_code", "drug_class")


ENRICHED_DISPENSING_COLUMNS = [
    "patient_id", "dispensing_date", "atc_code", "year_month", "year", "month", "is_benzodiazepine", "is_z_drug",
    "is_opioid", "is_antidepressant", "is_stimulant", "is_psychotropic", "days_to_dispense", "drug_class",
]


def enrich_dispensings(spark: SparkSession, data_dir: str) -> DataFrame:
    return inp.enriched_dispensings(spark, data_dir).select(*ENRICHED_DISPENSING_COLUMNS)


def prepare_dispensings(spark: SparkSession, data_dir: str) -> DataFrame:
    return inp.prepared_dispensings(spark, data_dir).select(
        "patient_id", "dispensing_date", "atc_code", "ddd", "drug_class", "is_benzodiazepine", "is_z_drug",
        "is_opioid", "is_psychotropic", "year", "year_month")


# ---- trends ---------------------------------------------------------------------------------------------


def annual_counts(spark: SparkSession, data_dir: str, admitted_only: bool = False) -> DataFrame:
    out = tr.annual_counts(inp.enriched_visits(spark, data_dir), admitted_only=admitted_only)
    return out.select("drug_class", F.col("year").cast("int").alias("year"), "n_cases")


def trend_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.trend_metrics(tr.annual_counts(inp.enriched_visits(spark, data_dir)))


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.trend_summary(tr.trend_metrics(tr.annual_counts(inp.enriched_visits(spark, data_dir))))


def poisoning_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.poisoning_trends(inp.enriched_visits(spark, data_dir))


def mental_health_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.mental_health_trends(inp.enriched_visits(spark, data_dir))


def case_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.case_comorbidity(inp.enriched_visits(spark, data_dir))


def interrupted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.interrupted_trend(inp.enriched_visits(spark, data_dir))


def trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which the trend of each poisoning class changed."""
    return br.trend_breaks(inp.enriched_visits(spark, data_dir))


def interruption_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How certain the change in poisonings at March 2020 is, per class."""
    return br.interruption_effects(inp.enriched_visits(spark, data_dir))


def top_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.top_volume_series(tr.annual_counts(inp.enriched_visits(spark, data_dir)))


def growth_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.growth_comparison(tr.poisoning_trend_metrics(inp.enriched_visits(spark, data_dir)))


def growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = tr.visit_trend_metrics(inp.enriched_visits(spark, data_dir))
    return tr.growth_drivers(metrics.filter(F.col("scope") == "all"))


def _stratum_counts(spark: SparkSession, data_dir: str, with_facility: bool = False) -> DataFrame:
    dims = dict(inp.STRATUM_DIMENSIONS)
    if with_facility:
        dims.update(inp.FACILITY_DIMENSION)
    return tr.stratum_year_counts(inp.stratified_visits(spark, data_dir), dims)


def stratified_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.stratified_trends(_stratum_counts(spark, data_dir))


def _facility_trends(counts: DataFrame) -> DataFrame:
    return tr.stratified_trends(counts.filter(F.col("dimension") == "facility_id"), only_with_cases=True)


def facility_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = tr.stratum_year_counts(inp.enriched_visits(spark, data_dir), inp.FACILITY_DIMENSION)
    return _facility_trends(counts).select(F.col("stratum").alias("facility_id"), "n_years", "total_cases",
                                           "mean_cases", "mean_yoy_growth")


def facility_heterogeneity(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.facility_heterogeneity(facility_trends(spark, data_dir))


def stratum_annual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.stratum_annual_series(_stratum_counts(spark, data_dir))


def _fastest_candidates(ev: DataFrame, strata: DataFrame) -> DataFrame:
    metrics = tr.visit_trend_metrics(ev)
    name = F.when(F.col("analysis") == "poisoning", F.concat(F.lit("poisoning_"), F.col("scope"))).otherwise(
        F.col("analysis"))
    visits = metrics.select(name.alias("analysis"), F.col("class").alias("name"), "mean_yoy_growth", "total_cases")
    strat = strata.select(F.col("dimension").alias("analysis"), F.col("stratum").alias("name"), "mean_yoy_growth",
                          "total_cases")
    return visits.unionByName(strat)


def stratified_rows(counts: DataFrame) -> DataFrame:
    """Stratified trends for sex, age group and residence type, plus facility trends (facilities with cases)."""
    rows = tr.stratified_trends(counts)
    return rows.filter((F.col("dimension") != "facility_id") | (F.col("n_years") > 0))


def fastest_growing(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = inp.enriched_visits(spark, data_dir)
    return tr.fastest_growing(_fastest_candidates(ev, stratified_rows(_stratum_counts(spark, data_dir, True))))


# ---- drug use -------------------------------------------------------------------------------------------


def monthly_prescription_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ut.monthly_prescription_counts(inp.enriched_dispensings(spark, data_dir))


def approx_monthly_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return ut.approx_monthly_patients(inp.enriched_dispensings(spark, data_dir))


def prescribing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ut.prescribing_summary(inp.enriched_dispensings(spark, data_dir))


def monthly_ddd_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ut.monthly_ddd_rates(inp.prepared_dispensings(spark, data_dir))


def annual_ddd_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ut.annual_ddd_summary(inp.prepared_dispensings(spark, data_dir))


def ddd_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ut.ddd_rate_matrix(annual_ddd_summary(spark, data_dir))


def chronic_users_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ut.chronic_users_by_rate(inp.enriched_dispensings(spark, data_dir))


def user_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return ut.user_types(inp.prepared_dispensings(spark, data_dir))


def user_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ut.user_type_distribution(user_types(spark, data_dir))


def chronic_patient_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return ut.chronic_patient_years(inp.enriched_dispensings(spark, data_dir))


def chronic_users_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return ut.chronic_users_by_gap(inp.enriched_dispensings(spark, data_dir))


def top_ddd_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ut.top_ddd_classes(inp.enriched_dispensings(spark, data_dir))


# ---- linkage --------------------------------------------------------------------------------------------


CASE_COLUMNS = ["patient_id", "year_month", "diagnosis_code_primary", "drug_class", "presentation_date"]
LINK_COLUMNS = [
    *CASE_COLUMNS, "had_prior_rx", "n_prior_rx", "rx_drug_classes", "had_benzo_rx", "had_opioid_rx", "prior_ddd",
]


# ---- profiles -------------------------------------------------------------------------------------------


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    df = vs.label_poisoning_basic(inp.visits(spark, data_dir))
    df = vs.add_age_group(df)
    df = vs.add_residence_type(df, inp.urban_flags(spark, data_dir))
    columns = {
        "sex": pf.null_markers_as_null("sex_registry"),
        "disposition": pf.null_markers_as_null("disposition_desc"),
        "drug_class": pf.null_markers_as_null("drug_class"),
        "age_group": pf.null_markers_as_null("age_group"),
        "residence_type": pf.null_markers_as_null("residence_type"),
    }
    return pf.frequency_table(df, columns)


def visit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.visit_profile(inp.enriched_visits(spark, data_dir))


def dispensing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.dispensing_profile(inp.enriched_dispensings(spark, data_dir))


def monthly_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    basic = vs.label_poisoning_basic(inp.visits(spark, data_dir)).filter(F.col("is_intoxication"))
    return pf.monthly_volume_stats(basic, inp.enriched_dispensings(spark, data_dir))


def visit_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.visit_quality_report(inp.visits(spark, data_dir))


def dispensing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.dispensing_quality_report(inp.dispensings(spark, data_dir))


# ---- further analyses -----------------------------------------------------------------------------------


def intent_annual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-harm, accidental and other intents among basic poisoning cases, per year."""
    basic = vs.add_month_parts(vs.label_poisoning_basic(inp.visits(spark, data_dir)))
    return tr.intent_annual_counts(basic)


def atc_prefix_ddd_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual DDD rates by configured ATC prefix class, including antipsychotics."""
    parsed = inp.parsed_dispensings(spark, data_dir)
    labelled = dp.label_atc_by_prefix(parsed).withColumn("year", F.year("dispensing_date"))
    return ut.prefix_class_ddd_rates(labelled)


def label_icd9_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of the drug group of each visit's ICD-9 poisoning code."""
    return vs.label_icd9_group(inp.visits(spark, data_dir)).select(*VISIT_KEY_COLUMNS, "group_name")


def trend_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug classes ranked by volume, mean volume, mean growth and compound growth."""
    return tr.trend_rankings(trend_metrics(spark, data_dir))


def facility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly surveillance of facilities for unusually many poisoning cases."""
    return tr.facility_alerts(inp.enriched_visits(spark, data_dir))


def stratified_admitted_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisoning trends per stratum among admitted visits only."""
    admitted = inp.stratified_visits(spark, data_dir).filter(F.col("is_admitted"))
    return tr.stratified_trends(tr.stratum_year_counts(admitted, inp.STRATUM_DIMENSIONS))


def monthly_counts_by_age_sex(spark: SparkSession, data_dir: str,
                              drug_classes: tuple[str, ...] = ("benzodiazepine", "z_drug")) -> DataFrame:
    """Monthly dispensings and patients of the chosen drug classes by age group and sex."""
    chosen = inp.enriched_dispensings(spark, data_dir).filter(F.col("drug_class").isin(*drug_classes))
    return ut.monthly_prescription_counts(vs.add_age_group(chosen), by=["age_group", "sex"])


# ---- follow-up of patients ------------------------------------------------------------------------------


def repeat_poisonings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisoned patients who return with another poisoning within twelve months, by intent and year."""
    return fu.repeat_poisonings(inp.cases(spark, data_dir))


def outpatient_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every poisoning case with the patient's psychiatric contacts in the year before."""
    contacts = tables.read_table(spark, data_dir, tables.CONTACTS)
    return fu.outpatient_linkage(inp.cases(spark, data_dir), contacts).select(
        *VISIT_KEY_COLUMNS, "drug_class", "presentation_date", "had_prior_contact", "n_prior_contacts",
        "days_since_last_contact", "contact_classes")


def hospital_discharge_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of poisoning cases that hospital discharge records confirm."""
    discharges = tables.read_table(spark, data_dir, tables.DISCHARGES)
    return fu.hospital_discharge_agreement(inp.cases(spark, data_dir), discharges)


def psychiatric_service_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Psychotropic prescribing of patients with and without psychiatric contact."""
    contacts = tables.read_table(spark, data_dir, tables.CONTACTS)
    return fu.psychiatric_service_use(inp.prepared_dispensings(spark, data_dir), contacts)


def new_user_poisoning_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users of each psychotropic class and how many are poisoned within a year."""
    return fu.new_user_poisoning_risk(inp.prepared_dispensings(spark, data_dir), inp.cases(spark, data_dir))


def time_to_next_poisoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long poisoned patients stay free of another poisoning, by intent of the first."""
    return fu.time_to_next_poisoning(inp.cases(spark, data_dir))


def missed_poisonings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients admitted with a poisoning whom neither emergency nor hospital coding shows, per year."""
    return fu.missed_poisonings(inp.cases(spark, data_dir), tables.read_table(spark, data_dir, tables.DISCHARGES))


# ---- treatment and poisoning ----------------------------------------------------------------------------
