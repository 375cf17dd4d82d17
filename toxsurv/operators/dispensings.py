"""Parsing and labelling jobs for pharmacy dispensings (narrow projections, no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxsurv.functions import atc
from toxsurv.functions.cleaning import elapsed_days, parse_decimal, parse_timestamp

DATE_COLUMNS = ["prescription_date", "dispensing_date"]


CLEAN_ATC = "_clean_atc"


def parse_dispensings(dispensings: DataFrame) -> DataFrame:
    """Dates to ``timestamp_ntz`` and DDD to double; unreadable values become null, odd values stay."""
    cols = {c: parse_timestamp(c) for c in DATE_COLUMNS if c in dispensings.columns}
    cols["ddd"] = parse_decimal("ddd") if "ddd" in dispensings.columns else F.lit(None).cast("double")
    return dispensings.withColumns(cols)


def _month_parts(date_col: str = "dispensing_date") -> dict[str, F.Column]:
    d = F.col(date_col)
    return {"year_month": F.date_format(d, "yyyyMM"), "year": F.year(d), "month": F.month(d)}


def _with_clean(dispensings: DataFrame, code_col: str) -> DataFrame:
    return dispensings.withColumn(CLEAN_ATC, atc.clean_code(code_col))


def label_atc(dispensings: DataFrame, code_col: str = "atc_code") -> DataFrame:
    """Cleaned-code labels: psychotropic flag, drug class and pharmacological group."""
    return _with_clean(dispensings, code_col).withColumns(atc.label(CLEAN_ATC)).drop(CLEAN_ATC)


def label_atc_by_prefix(dispensings: DataFrame, code_col: str = "atc_code") -> DataFrame:
    return _with_clean(dispensings, code_col).withColumn("drug_class", atc.prefix_class(CLEAN_ATC)).drop(CLEAN_ATC)


def enrich_dispensings(dispensings: DataFrame, code_col: str = "atc_code", parsed: bool = False) -> DataFrame:
    """Month parts, five class flags, psychotropic flag, dispensing delay and class; codes used as given."""
    df = dispensings if parsed else parse_dispensings(dispensings)
    enrich = atc.enrichment(code_col)
    return df.withColumns({
        **_month_parts(),
        **{k: v for k, v in enrich.items() if k != "drug_class"},
        "days_to_dispense": elapsed_days("prescription_date", "dispensing_date"),
        "drug_class": enrich["drug_class"],
    })


def prepare_dispensings(dispensings: DataFrame, code_col: str = "atc_code", parsed: bool = False) -> DataFrame:
    """Small-extract route: cleaned-code class with flags derived from it, parsed dates and doses."""
    df = label_atc(dispensings if parsed else parse_dispensings(dispensings), code_col).drop("group_name")
    cls = F.col("drug_class")
    d = F.col("dispensing_date")
    return df.withColumns({
        "is_benzodiazepine": cls == "benzodiazepine",
        "is_z_drug": cls == "z_drug",
        "is_opioid": cls == "opioid",
        "year": F.year(d),
        "year_month": F.date_format(d, "yyyyMM"),
    })


def with_linkage_class(dispensings: DataFrame, code_col: str = "atc_code", out_col: str = "rx_class") -> DataFrame:
    """Cleaned-code class for linkage, where a null or empty code counts as ``other``."""
    df = _with_clean(dispensings, code_col)
    cls = atc.label(CLEAN_ATC)["drug_class"]
    return df.withColumn(out_col, F.when(cls == "unknown", F.lit("other")).otherwise(cls)).drop(CLEAN_ATC)
