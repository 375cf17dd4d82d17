"""Profiles, frequency tables, quality reports and report headlines.

Each is one aggregate (rollups where a total row is wanted) over the labelled tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toxsurv.functions.cleaning import (
    is_missing, is_patient, month_year, null_if_missing, parse_decimal, parse_timestamp, safe_pct, strip, valid_month,
)
from toxsurv.functions.codebooks import PLACEHOLDER_PATIENT_ID
from toxsurv.operators.grids import one_row


def frequency_table(df: DataFrame, columns: Mapping[str, str | Column], top_k: int | None = None) -> DataFrame:
    """Count and percent per non-null value of each column, most frequent first (ties by value).

    Nulls get no row but stay in the denominator, which is all rows. One pre-aggregate over all the columns
    feeds every table, so the data is scanned once. ``top_k`` keeps the first k values of each column.
    """
    names = list(columns)
    pre = df.groupBy(*[F.col(c).cast("string").alias(n) if isinstance(c, str) else c.cast("string").alias(n)
                       for n, c in columns.items()]).agg(F.count(F.lit(1)).alias("_n"))
    stacked = pre.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("value")) for n in names])).alias("_c"),
        "_n").select("_c.column_name", "_c.value", "_n")
    counts = stacked.groupBy("column_name", "value").agg(F.sum("_n").alias("n"))
    per_column = Window.partitionBy("column_name")
    with_total = counts.withColumn("_total", F.sum("n").over(per_column)).filter(F.col("value").isNotNull())
    ranked = with_total.withColumn(
        "rank", F.row_number().over(per_column.orderBy(F.desc("n"), F.asc("value"))).cast("int"))
    if top_k is not None:
        ranked = ranked.filter(F.col("rank") <= top_k)
    return ranked.select("column_name", "value", F.col("n").cast("long").alias("n"),
                         safe_pct("n", "_total").alias("pct"), "rank")


def visit_profile(enriched: DataFrame) -> DataFrame:
    """Overall and per-year visit profile: month range, ages, cases, mental-health visits, admissions."""
    vm = valid_month("year_month")
    age = F.col("age_years")
    rolled = enriched.rollup("year").agg(
        F.grouping("year").alias("_total"),
        F.count(F.lit(1)).alias("n_visits"),
        F.min(vm).alias("min_year_month"), F.max(vm).alias("max_year_month"),
        F.avg(age).alias("mean_age"), F.median(age).cast("double").alias("median_age"),
        F.min(age).alias("min_age"), F.max(age).alias("max_age"),
        F.count_if(age.isNull()).alias("n_age_missing"),
        F.count_if(F.col("is_intoxication")).alias("n_cases"),
        F.count_if(F.col("is_mental_health")).alias("n_mental_health"),
        F.count_if(F.col("is_admitted")).alias("n_admitted"),
    )
    rolled = rolled.filter((F.col("_total") == 1) | F.col("year").isNotNull())
    return rolled.select(
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.lit("year")).alias("level"),
        F.when(F.col("_total") == 0, F.col("year")).cast("int").alias("year"),
        "n_visits", "min_year_month", "max_year_month", "mean_age", "median_age", "min_age", "max_age",
        "n_age_missing",
        "n_cases", safe_pct("n_cases", "n_visits").alias("pct_cases"),
        "n_mental_health", safe_pct("n_mental_health", "n_visits").alias("pct_mental_health"),
        "n_admitted", safe_pct("n_admitted", "n_visits").alias("pct_admitted"),
    )


def dispensing_profile(enriched: DataFrame) -> DataFrame:
    """One-row dispensing profile."""
    agg = enriched.agg(
        F.count(F.lit(1)).alias("n_dispensings"),
        F.min("year").cast("int").alias("min_year"), F.max("year").cast("int").alias("max_year"),
        F.count_distinct(F.when(is_patient("patient_id"), F.col("patient_id"))).alias("n_patients"),
        F.count_if(F.col("is_psychotropic")).alias("n_psychotropic"),
        F.count_if(F.col("drug_class") == "benzodiazepine").alias("n_benzodiazepine"),
        F.count("ddd").alias("n_ddd"), F.avg("ddd").alias("mean_ddd"), F.sum("ddd").alias("total_ddd"),
    )
    return agg.select("n_dispensings", "min_year", "max_year", "n_patients", "n_psychotropic",
                      safe_pct("n_psychotropic", "n_dispensings").alias("pct_psychotropic"),
                      "n_benzodiazepine", "n_ddd", "mean_ddd", "total_ddd")


def volume_stats(per_month: DataFrame, series: str) -> DataFrame:
    """Months with data and mean, min and max per month of a (month, count) table; one row even if empty."""
    return per_month.agg(
        F.count(F.lit(1)).alias("n_months"), F.avg("n").alias("mean_per_month"),
        F.min("n").cast("long").alias("min_per_month"), F.max("n").cast("long").alias("max_per_month"),
    ).select(F.lit(series).alias("series"), "*")


def monthly_volume_stats(cases: DataFrame, enriched_dispensings: DataFrame) -> DataFrame:
    case_months = cases.select(valid_month("year_month").alias("m")).filter(F.col("m").isNotNull()).groupBy("m").agg(
        F.count(F.lit(1)).alias("n"))
    benzo_months = enriched_dispensings.filter(
        (F.col("drug_class") == "benzodiazepine") & F.col("year_month").isNotNull()).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("n"))
    return volume_stats(case_months, "cases").unionByName(volume_stats(benzo_months, "benzodiazepine_dispensings"))


def _is_placeholder(c: str) -> Column:
    return F.coalesce(F.col(c) == F.lit(PLACEHOLDER_PATIENT_ID), F.lit(False))


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (strip(c) == "")


ROW_DIGEST = "_row_digest"


def _with_digest(df: DataFrame) -> DataFrame:
    """Add a digest of the whole row that tells null from empty text."""
    return df.withColumn(ROW_DIGEST, F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256))


def _quality_counts(digested: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Rows failing each check, plus repeated rows beyond the first, from one aggregate.

    Rows are grouped by their digest, so the shuffle carries a digest and the outcome of the checks, never whole rows
    with their free text. Identical rows have the same outcome, and partial aggregation merges them before the shuffle.
    """
    failed = digested.select(ROW_DIGEST, *[F.coalesce(cond, F.lit(False)).alias(name) for name, cond in checks.items()])
    agg = failed.groupBy(ROW_DIGEST, *checks).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.sum("_n").alias("_all"),
        *[F.coalesce(F.sum(F.when(F.col(name), F.col("_n"))), F.lit(0)).alias(name) for name in checks],
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated_row"),
    )
    names = [*checks, "repeated_row"]
    long = agg.unpivot(["_all"], names, "check", "n_rows")
    return long.select("check", F.col("n_rows").cast("long").alias("n_rows"),
                       safe_pct("n_rows", "_all").alias("pct"))


def visit_checks() -> dict[str, Column]:
    sr, sf = F.col("sex_registry"), F.col("sex_flow")
    return {
        "missing_patient": _blank("patient_id"),
        "placeholder_patient": _is_placeholder("patient_id"),
        "bad_month": month_year("year_month").isNull(),
        "bad_age": F.col("age_years").isNull() | (F.col("age_years") < 0) | (F.col("age_years") > 150),
        "sex_mismatch": sr.isin("F", "M") & sf.isin("F", "M") & (sr != sf),
        "missing_primary_code": is_missing("diagnosis_code_primary"),
        "missing_disposition": is_missing("disposition_code"),
    }


def visit_quality_report(visits: DataFrame) -> DataFrame:
    return _quality_counts(_with_digest(visits), visit_checks())


def dispensing_checks() -> dict[str, Column]:
    """Checks over raw dispensing columns plus their parsed forms ``_disp``, ``_pres`` and ``_ddd``."""
    disp, pres, ddd = F.col("_disp"), F.col("_pres"), F.col("_ddd")
    file_year = F.regexp_extract(F.col("extract_file"), r"^pharma_([0-9]{4})\.csv$", 1)
    return {
        "bad_dispensing_date": disp.isNull(),
        "bad_prescription_date": pres.isNull(),
        "dispensed_before_prescribed": disp.isNotNull() & pres.isNotNull() & (disp < pres),
        "missing_ddd": ddd.isNull(),
        "negative_ddd": ddd < 0,
        "missing_atc": _blank("atc_code"),
        "missing_patient": _blank("patient_id"),
        "placeholder_patient": _is_placeholder("patient_id"),
        "late_row": (file_year != "") & F.year(disp).isNotNull() & (file_year.try_cast("int") != F.year(disp)),
    }


def dispensing_quality_report(dispensings: DataFrame) -> DataFrame:
    raw = _with_digest(dispensings)
    parsed = raw.withColumns({"_disp": parse_timestamp("dispensing_date"), "_pres": parse_timestamp("prescription_date"),
                              "_ddd": parse_decimal("ddd")})
    return _quality_counts(parsed, dispensing_checks())


def study_headlines(enriched_visits: DataFrame, dispensings: DataFrame, linkage: DataFrame,
                    trends: DataFrame) -> DataFrame:
    """One row of report headlines, computed (none hard-coded).

    Visit totals and the most common class (most dated poisoning cases, ties by name) come from one
    aggregate per drug class, so they share a single read of the visits.
    """
    cases = F.col("is_intoxication")
    per_class = enriched_visits.groupBy("drug_class").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(cases).alias("_cases"),
        F.count_if(F.col("is_admitted")).alias("_admitted"),
        F.count_if(cases & F.col("year").isNotNull()).alias("_dated"),
    )
    most = F.when(F.col("drug_class").isNotNull() & (F.col("_dated") > 0),
                  F.struct((-F.col("_dated")).alias("_neg"), F.col("drug_class")))
    visits = per_class.agg(
        F.sum("_n").alias("n_visits"), F.sum("_cases").alias("n_cases"), F.sum("_admitted").alias("_n_admitted"),
        F.min_by("drug_class", most).alias("most_common_class"),
    ).select(F.col("n_visits").cast("long").alias("n_visits"), F.col("n_cases").cast("long").alias("n_cases"),
             safe_pct("n_cases", "n_visits").alias("pct_cases"), safe_pct("_n_admitted", "n_visits").alias("pct_admitted"),
             "most_common_class")
    disp = dispensings.agg(F.count(F.lit(1)).alias("n_dispensings"))
    linked = linkage.select("pct_linked")
    fastest = trends.filter((F.col("scope") == "all") & (F.col("rank") == 1)).agg(
        F.first("drug_class", ignorenulls=True).alias("fastest_growing_class"))
    parts = one_row(visits, disp, linked, fastest)
    return parts.select("n_visits", "n_cases", "pct_cases", "n_dispensings", "pct_admitted", "pct_linked",
                        "fastest_growing_class", "most_common_class")


def null_markers_as_null(c: str) -> Column:
    return null_if_missing(c)
