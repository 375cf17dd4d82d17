"""Labelling jobs for emergency-department visits.

All are narrow projections (no shuffle) except ``add_residence_type``, a lookup join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxsurv.functions import icd
from toxsurv.functions.cleaning import (
    age_group as age_group_expr,
    is_missing,
    null_if_missing,
    strip,
    valid_month,
)
from toxsurv.functions.codebooks import ADMISSION_CODES
from toxsurv.sources.lookup import municipality_key

VISIT_KEY_COLUMNS = ["patient_id", "year_month", "diagnosis_code_primary"]


def null_missing_markers(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null the text that, trimmed, is a missing marker, in the given (default: all string) columns."""
    cols = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: null_if_missing(c) for c in cols})


CLEAN_PRIMARY = "_clean_primary"
CLEAN_SECONDARY = "_clean_secondary"
MONTH_TEXT = "_month_text"


def _with_clean(visits: DataFrame, code_col: str, name: str = CLEAN_PRIMARY) -> DataFrame:
    """Add the cleaned code once, so that every rule reads it instead of cleaning again."""
    return visits.withColumn(name, icd.clean_code(code_col))


def flag_poisoning(visits: DataFrame, code_col: str = "diagnosis_code_primary",
                   include_adverse_effects: bool = False) -> DataFrame:
    df = _with_clean(visits, code_col)
    return df.withColumn("is_poisoning", icd.is_poisoning(CLEAN_PRIMARY, include_adverse_effects)).drop(CLEAN_PRIMARY)


def label_intent(visits: DataFrame, code_col: str = "diagnosis_code_primary") -> DataFrame:
    return _with_clean(visits, code_col).withColumn("intent", icd.intent(CLEAN_PRIMARY)).drop(CLEAN_PRIMARY)


def label_poisoning_basic(visits: DataFrame, code_col: str = "diagnosis_code_primary") -> DataFrame:
    """Basic case flag, coding system, seven-value class and intent of the primary diagnosis.

    This definition calls cocaine and cannabis (T405, T407) opioids, as all of T40 is opioid, and an adverse
    effect written without an X (such as T43625A) is a case with null intent.
    """
    return _with_clean(visits, code_col).withColumns(icd.basic_labels(CLEAN_PRIMARY)).drop(CLEAN_PRIMARY)


def label_poisoning_detailed(visits: DataFrame, code_col: str = "diagnosis_code_primary") -> DataFrame:
    return _with_clean(visits, code_col).withColumns(icd.detailed_labels(CLEAN_PRIMARY)).drop(CLEAN_PRIMARY)


def label_mental_health(visits: DataFrame, code_col: str = "diagnosis_code_primary") -> DataFrame:
    return _with_clean(visits, code_col).withColumns(icd.mental_health_labels(CLEAN_PRIMARY)).drop(CLEAN_PRIMARY)


def label_icd9_group(visits: DataFrame, code_col: str = "diagnosis_code_primary") -> DataFrame:
    return _with_clean(visits, code_col).withColumn("group_name", icd.icd9_group(CLEAN_PRIMARY)).drop(CLEAN_PRIMARY)


def _month_parts_from(text_col: str) -> dict[str, F.Column]:
    t = F.col(text_col)
    return {"year": F.substring(t, 1, 4).cast("int"), "month": F.substring(t, 5, 2).cast("int")}


def add_month_parts(visits: DataFrame, month_col: str = "year_month") -> DataFrame:
    """Year and month of a valid ``yyyyMM`` month (six digits, month 01-12), else null."""
    df = visits.withColumn(MONTH_TEXT, valid_month(month_col))
    return df.withColumns(_month_parts_from(MONTH_TEXT)).drop(MONTH_TEXT)


def is_admitted(disposition_col: str = "disposition_code", admission_codes: list[str] | None = None) -> F.Column:
    codes = admission_codes or ADMISSION_CODES
    return F.coalesce(strip(disposition_col).isin(codes), F.lit(False))


def enrich_visits(visits: DataFrame, primary_col: str = "diagnosis_code_primary",
                  secondary_col: str = "diagnosis_code_secondary", month_col: str = "year_month",
                  disposition_col: str = "disposition_code", admission_codes: list[str] | None = None) -> DataFrame:
    """Year, month, admission flag, and detailed poisoning and mental-health classes.

    Each class comes from the primary diagnosis, or from the secondary one when the primary is not a case,
    so one visit can be both a poisoning case and a mental-health visit.
    """
    df = visits.withColumns({
        CLEAN_PRIMARY: icd.clean_code(primary_col), CLEAN_SECONDARY: icd.clean_code(secondary_col),
        MONTH_TEXT: valid_month(month_col),
    })
    p = icd.detailed_labels(CLEAN_PRIMARY)
    s = icd.detailed_labels(CLEAN_SECONDARY)
    pm = icd.mental_health_labels(CLEAN_PRIMARY)
    sm = icd.mental_health_labels(CLEAN_SECONDARY)
    return df.withColumns({
        **_month_parts_from(MONTH_TEXT),
        "is_admitted": is_admitted(disposition_col, admission_codes),
        "drug_class": F.when(p["is_intoxication"], p["drug_class"]).otherwise(s["drug_class"]),
        "is_intoxication": p["is_intoxication"] | s["is_intoxication"],
        "mental_health_class": F.when(pm["is_mental_health"], pm["diagnosis_class"]).otherwise(sm["diagnosis_class"]),
        "is_mental_health": pm["is_mental_health"] | sm["is_mental_health"],
    }).drop(CLEAN_PRIMARY, CLEAN_SECONDARY, MONTH_TEXT)


def add_age_group(visits: DataFrame, age_col: str = "age_years", out_col: str = "age_group") -> DataFrame:
    return visits.withColumn(out_col, age_group_expr(age_col))


def case_cohort(visits: DataFrame, code_col: str = "diagnosis_code_primary", month_col: str = "year_month",
                code_prefixes: list[str] | None = None) -> DataFrame:
    """Basic poisoning cases with an imputed presentation date, the 15th of the visit month.

    A malformed month keeps the row with null ``year`` and ``presentation_date``. ``code_prefixes`` optionally
    restricts cases to cleaned codes with one of the prefixes (off by default).
    """
    df = visits.withColumns({CLEAN_PRIMARY: icd.clean_code(code_col), MONTH_TEXT: valid_month(month_col)})
    labelled = df.withColumns(icd.basic_labels(CLEAN_PRIMARY)).filter(F.col("is_intoxication"))
    if code_prefixes:
        labelled = labelled.filter(icd.prefix_filter(CLEAN_PRIMARY, code_prefixes))
    parts = _month_parts_from(MONTH_TEXT)
    return labelled.withColumns({
        "year": parts["year"],
        "presentation_date": F.make_date(parts["year"], parts["month"], F.lit(15)),
    }).drop(CLEAN_PRIMARY, MONTH_TEXT)


def add_residence_type(visits: DataFrame, urban_flags: DataFrame | None, residence_col: str = "residence",
                       out_col: str = "residence_type", default: str = "Unknown") -> DataFrame:
    """``Urban`` or ``Rural`` by the municipality of residence; null, empty or unknown names get the default.

    A left lookup join on the trimmed, lower-cased name keeps every visit row. Spark picks the kind of join by
    the lookup's size. Without a lookup every row gets the default.
    """
    if urban_flags is None:
        return visits.withColumn(out_col, F.lit(default))
    flags = urban_flags.select("municipality_key", "is_urban")
    keyed = visits.withColumn("_mkey", municipality_key(residence_col))
    joined = keyed.join(flags, keyed["_mkey"] == flags["municipality_key"], "left")
    label = F.when(F.col("is_urban"), F.lit("Urban")).when(~F.col("is_urban"), F.lit("Rural")).otherwise(F.lit(default))
    return joined.withColumn(out_col, label).drop("_mkey", "municipality_key", "is_urban")


def sex_stratum(sex_col: str = "sex_registry") -> F.Column:
    return F.when(~is_missing(sex_col), F.col(sex_col))
