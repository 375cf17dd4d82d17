"""Drug-use jobs over dispensings: monthly counts, prescribing summaries, DDD rates and chronic use.

All are partial-plus-final hash aggregates. The placeholder patient id (about a tenth of all rows) is nulled
before any distinct count, and grouping by patient is map-side combined, so a hot patient key never reaches
one reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxsurv.functions.cleaning import elapsed_days, is_patient, patient_or_null, round_half_even, safe_pct
from toxsurv.functions.codebooks import PRIMARY_DRUG_CLASSES

POPULATION = 10_000_000
DAYS_PER_MONTH = 30
DAYS_PER_YEAR = 365


def ddd_per_1000_per_day(total_ddd, days: int, population: int = POPULATION) -> F.Column:
    """(total / days) / (population / 1000); 0 when either divisor is 0."""
    if days == 0 or population == 0:
        return F.lit(0.0)
    return (total_ddd / F.lit(float(days))) / F.lit(population / 1000.0)


def monthly_prescription_counts(enriched: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Dispensings and distinct patients per dispensing month and class (null months form a group)."""
    keys = ["year_month", "drug_class", *(by or [])]
    return enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_prescriptions"),
        F.count_distinct(patient_or_null("patient_id")).alias("n_patients"),
    )


def approx_monthly_patients(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact dispensings and HyperLogLog++ distinct patients per month and class.

    With ``rsd`` 0.01 the sketch has 2^14 registers per group, so it stays within a few percent for large
    groups and is practically exact for small ones, at a fixed state size per group.
    """
    return enriched.groupBy("year_month", "drug_class").agg(
        F.count(F.lit(1)).alias("n_prescriptions"),
        F.approx_count_distinct(patient_or_null("patient_id"), rsd).alias("approx_patients"),
    )


_FLAG_COUNTS = ["benzodiazepine", "z_drug", "opioid", "antidepressant", "stimulant", "psychotropic"]


def prescribing_summary(enriched: DataFrame) -> DataFrame:
    """Per dispensing year (null dates as a null-year group) and overall, weighted by dispensing.

    Counts, ages and sexes come from one small aggregate per year, age and sex; distinct patients from one row per
    patient with the years they appear in.
    """
    groups = enriched.groupBy("year", "age_years", "sex").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(f"is_{f}")).alias(f"n_{f}") for f in _FLAG_COUNTS])
    n, age = F.col("_n"), F.col("age_years")
    rolled = groups.rollup("year").agg(
        F.when(F.grouping("year") == 1, F.lit("all")).otherwise(F.lit("year")).alias("level"),
        F.sum(n).alias("n_dispensings"), *[F.sum(f"n_{f}").alias(f"n_{f}") for f in _FLAG_COUNTS],
        F.try_divide(F.sum(age * n), F.sum(F.when(age.isNotNull(), n))).cast("double").alias("mean_age"),
        F.percentile(age, F.lit(0.5), n).alias("median_age"),
        F.try_divide(F.coalesce(F.sum(F.when(F.col("sex") == "F", n)), F.lit(0)), F.sum(F.when(F.col("sex").isNotNull(), n))).alias("prop_female"),
    )
    years = enriched.filter(is_patient("patient_id")).groupBy("patient_id").agg(
        F.collect_set(F.struct(F.lit("year").alias("level"), "year")).alias("_years"))
    total = F.struct(F.lit("all").alias("level"), F.lit(None).cast("int").alias("year"))
    patients = years.select(F.explode(F.array_append("_years", total)).alias("_y")).groupBy("_y").agg(
        F.count(F.lit(1)).alias("n_patients"))
    same = (F.col("level") == F.col("_y.level")) & F.col("year").eqNullSafe(F.col("_y.year"))
    return rolled.join(patients, same, "left").select(
        "level", F.col("year").cast("int").alias("year"), "n_dispensings", F.coalesce("n_patients", F.lit(0)).alias("n_patients"),
        *[f"n_{f}" for f in _FLAG_COUNTS], "mean_age", "median_age", "prop_female")


def monthly_ddd_rates(prepared: DataFrame, population: int = POPULATION) -> DataFrame:
    """Total DDD and DDD per 1,000 inhabitants per day per month and class, with a fixed 30-day month."""
    agg = prepared.filter(F.col("dispensing_date").isNotNull()).groupBy("year_month", "drug_class").agg(
        F.coalesce(F.sum("ddd"), F.lit(0.0)).alias("total_ddd"))
    return agg.withColumn("ddd_per_1000_per_day", ddd_per_1000_per_day(F.col("total_ddd"), DAYS_PER_MONTH, population))


def annual_ddd_summary(prepared: DataFrame, population: int = POPULATION) -> DataFrame:
    """Per year and class: total DDD, patients, DDD per 1,000 inhabitants per day (365 days), DDD per patient."""
    agg = prepared.filter(F.col("year").isNotNull()).groupBy("year", "drug_class").agg(
        F.coalesce(F.sum("ddd"), F.lit(0.0)).alias("total_ddd"),
        F.count_distinct(patient_or_null("patient_id")).alias("n_patients"),
    )
    return agg.select(
        F.col("year").cast("int").alias("year"), "drug_class", "total_ddd", "n_patients",
        ddd_per_1000_per_day(F.col("total_ddd"), DAYS_PER_YEAR, population).alias("ddd_per_1000_day"),
        F.try_divide(F.col("total_ddd"), F.col("n_patients")).alias("ddd_per_patient"),
    )


def ddd_rate_matrix(annual_summary: DataFrame, classes: list[str] | None = None) -> DataFrame:
    """Year by class matrix of annual rates rounded to 2 decimals; absent cells stay null."""
    classes = classes or PRIMARY_DRUG_CLASSES
    wide = annual_summary.groupBy("year").pivot("drug_class", classes).agg(F.first("ddd_per_1000_day"))
    return wide.select("year", *[round_half_even(F.col(c), 2).alias(c) for c in classes])


def chronic_users_by_rate(enriched: DataFrame, min_per_year: float = 4, min_span_days: int = 90,
                          psychotropic_only: bool = True) -> DataFrame:
    """Per patient and class: count, first and last date, span, annualised rate and chronic flag.

    Null ids form their own group and the placeholder id counts as an ordinary id in this definition.
    """
    df = enriched.filter(F.col("is_psychotropic")) if psychotropic_only else enriched
    agg = df.groupBy("patient_id", "drug_class").agg(
        F.count(F.lit(1)).alias("n_prescriptions"),
        F.min("dispensing_date").alias("first_date"), F.max("dispensing_date").alias("last_date"),
    )
    span = elapsed_days("first_date", "last_date")
    rate = F.when(span.isNull() | (span == 0), F.col("n_prescriptions").cast("double")).otherwise(
        F.col("n_prescriptions") * F.lit(365.25) / span)
    return agg.select(
        "patient_id", "drug_class", "n_prescriptions", "first_date", "last_date", span.alias("span_days"),
        rate.alias("annual_rate"),
        F.coalesce((rate >= min_per_year) & (span >= min_span_days), F.lit(False)).alias("is_chronic"),
    )


def user_types(prepared: DataFrame, min_rx: int = 4, min_duration_days: int = 90) -> DataFrame:
    """Per patient and class over all time: ``Chronic`` with 4+ dated dispensings spanning 90+ days."""
    df = prepared.filter(patient_or_null("patient_id").isNotNull() & F.col("drug_class").isNotNull())
    agg = df.groupBy("patient_id", "drug_class").agg(
        F.min("dispensing_date").alias("first_date"), F.max("dispensing_date").alias("last_date"),
        F.count("dispensing_date").alias("n_prescriptions"),
        F.coalesce(F.sum("ddd"), F.lit(0.0)).alias("total_ddd"),
    )
    duration = elapsed_days("first_date", "last_date")
    chronic = F.coalesce((F.col("n_prescriptions") >= min_rx) & (duration >= min_duration_days), F.lit(False))
    return agg.select(
        "patient_id", "drug_class", "first_date", "last_date", "n_prescriptions", "total_ddd",
        duration.alias("duration_days"),
        F.when(chronic, F.lit("Chronic")).otherwise(F.lit("Sporadic")).alias("user_type"),
    )


def user_type_distribution(types: DataFrame) -> DataFrame:
    agg = types.groupBy("drug_class").agg(
        F.count_if(F.col("user_type") == "Chronic").alias("n_chronic"),
        F.count_if(F.col("user_type") == "Sporadic").alias("n_sporadic"),
    )
    return agg.withColumn("pct_chronic", round_half_even(safe_pct("n_chronic", F.col("n_chronic") + F.col("n_sporadic")), 1))


def _dated_patient_rows(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("dispensing_date").isNotNull() & patient_or_null("patient_id").isNotNull())


def chronic_patient_years(enriched: DataFrame, drug_class: str = "benzodiazepine", min_rx: int = 4) -> DataFrame:
    """Patient-years of one class labelled ``chronic`` (4+ dispensings in the year) or ``sporadic``."""
    rows = _dated_patient_rows(enriched).filter(F.col("drug_class") == drug_class)
    per_year = rows.groupBy("patient_id", F.year("dispensing_date").alias("y")).agg(F.count(F.lit(1)).alias("n"))
    labelled = per_year.withColumn("user_type", F.when(F.col("n") >= min_rx, "chronic").otherwise("sporadic"))
    per_type = labelled.groupBy("user_type").agg(
        F.count(F.lit(1)).alias("n_patient_years"), F.avg("n").alias("_mean"))
    total = F.sum("n_patient_years").over(Window.partitionBy())
    return per_type.select(
        "user_type", "n_patient_years", round_half_even("_mean", 1).alias("mean_rx_per_year"),
        safe_pct("n_patient_years", total).alias("pct_patient_years"),
    )


def chronic_users_by_gap(enriched: DataFrame, min_rx: int = 4, max_gap_days: int = 90) -> DataFrame:
    """Per patient, class and calendar year: chronic with 4+ dispensings and no gap above 90 days.

    Rows are first collapsed to distinct days (at most 366 per patient, class and year) with a map-side
    combined count, so the ordered window never sees more than a year of days, however hot the patient.
    """
    days = _dated_patient_rows(enriched).groupBy(
        "patient_id", "drug_class", F.year("dispensing_date").alias("year"),
        F.to_date("dispensing_date").alias("_day"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("patient_id", "drug_class", "year").orderBy("_day")
    gaps = days.withColumn("_gap", F.datediff("_day", F.lag("_day").over(w)))
    agg = gaps.groupBy("patient_id", "drug_class", "year").agg(
        F.sum("_n").alias("n_prescriptions"), F.max("_gap").alias("_max_gap"))
    max_gap = F.when(F.col("n_prescriptions") > 1, F.coalesce(F.col("_max_gap"), F.lit(0))).cast("int")
    chronic = (F.col("n_prescriptions") >= min_rx) & F.coalesce(max_gap <= max_gap_days, F.lit(False))
    return agg.select("patient_id", "drug_class", F.col("year").cast("int").alias("year"),
                      F.col("n_prescriptions").cast("long").alias("n_prescriptions"),
                      max_gap.alias("max_gap_days"), chronic.alias("is_chronic"))


def top_ddd_classes(enriched: DataFrame, top_n: int = 5) -> DataFrame:
    totals = enriched.groupBy("drug_class").agg(F.sum("ddd").alias("total_ddd"))
    w = Window.partitionBy().orderBy(F.desc_nulls_last("total_ddd"), F.asc("drug_class"))
    return totals.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top_n)


def prefix_class_ddd_rates(prefix_labelled: DataFrame, population: int = POPULATION) -> DataFrame:
    """Annual DDD per 1,000 inhabitants per day by configured-prefix class (null classes dropped)."""
    kept = prefix_labelled.filter(F.col("year").isNotNull() & F.col("drug_class").isNotNull())
    agg = kept.groupBy("year", "drug_class").agg(
        F.coalesce(F.sum("ddd"), F.lit(0.0)).alias("total_ddd"),
        F.count_distinct(patient_or_null("patient_id")).alias("n_patients"),
    )
    return agg.select(F.col("year").cast("int").alias("year"), "drug_class", "total_ddd", "n_patients",
                      ddd_per_1000_per_day(F.col("total_ddd"), DAYS_PER_YEAR, population).alias("ddd_per_1000_day"))
