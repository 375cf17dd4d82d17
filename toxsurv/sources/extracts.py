"""Raw CSV extracts with the hospital and pharmacy headers.

Every column is read as text; headers are renamed to the standard names, missing markers become null where
the loader asks for it, and types are applied with ``try_cast`` so bad values become null instead of failing.
Files with different header layouts are read one layout at a time and stacked by name, because a multi-file
CSV read binds columns by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toxsurv.functions.cleaning import null_if_missing

# Hospital visit extract headers and their standard names.
VISIT_HEADERS = {
    "Codice Fiscale Assistito MICROBIO": "patient_id",
    "Annomese_INGR": "year_month",
    "Eta(calcolata)": "age_years",
    "Eta (flusso)": "age_flow",
    "Sesso (anag ass.to)": "sex_registry",
    "Sesso (flusso)": "sex_flow",
    "Cod Diagnosi": "diagnosis_code_primary",
    "Diagnosi": "diagnosis_desc_primary",
    "Cod Diagnosi Secondaria": "diagnosis_code_secondary",
    "Diagnosi Secondaria": "diagnosis_desc_secondary",
    "Codice Esito": "disposition_code",
    "Descrizione Esito": "disposition_desc",
    "Codice Nazione(flusso)": "nationality_code",
    "Conteggio Persone fisiche": "person_count",
    "facility_id": "facility_id",
    "residence": "residence",
}

# Pharmacy dispensing extract headers and their standard names.
DISPENSING_HEADERS = {
    "Codice Fiscale Assistito MICROBIO": "patient_id",
    "Eta Anni": "age_years",
    "Sesso": "sex",
    "Data Prescrizione.Data": "prescription_date",
    "Data Erogazione.Data": "dispensing_date",
    "Cod Atc": "atc_code",
    "Desc Atc": "drug_name",
    "Cod Tipo Medico": "prescriber_type_code",
    "Desc Tipo Medico": "prescriber_type_desc",
    "DDD": "ddd",
}

VISIT_COLUMNS = list(VISIT_HEADERS.values())
DISPENSING_COLUMNS = list(DISPENSING_HEADERS.values()) + ["extract_file"]
_INT_COLUMNS = {"age_years", "person_count"}

# Substrings that find a column when its standard header is absent: (standard name, substrings).
_FALLBACK_SUBSTRINGS = [
    ("diagnosis_code_primary", ["diagnosi"]),
    ("atc_code", ["atc"]),
    ("dispensing_date", ["erogazione"]),
    ("prescription_date", ["prescrizione"]),
]


def standardise_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the headers that are present; find a few key columns by substring when absent."""
    present = {k: v for k, v in mapping.items() if k in df.columns and k != v}
    df = df.withColumnsRenamed(present)
    for target, subs in _FALLBACK_SUBSTRINGS:
        if target in mapping.values() and target not in df.columns:
            candidates = [c for c in df.columns if any(s in c.lower() for s in subs) and c not in mapping.values()]
            if candidates:
                df = df.withColumnRenamed(candidates[0], target)
    return df


def with_sex(df: DataFrame) -> DataFrame:
    """A ``sex`` column: kept if present, else the registry sex, else ``Unknown``."""
    if "sex" in df.columns:
        return df
    if "sex_registry" in df.columns:
        return df.withColumn("sex", F.col("sex_registry"))
    return df.withColumn("sex", F.lit("Unknown"))


def _int_from_text(c: str):
    # Through double, so "34.0" reads as 34.
    return F.col(c).try_cast("double").try_cast("long").try_cast("int")


def _read_csv(spark: SparkSession, path: str | list[str], sep: str, encoding: str) -> DataFrame:
    """Text columns of CSV files whose quoted values may hold doubled quotes and line breaks; empty text is null.

    Spark can't split such files, so an extract is read once and then kept as a table.
    """
    raw = spark.read.csv(path, header=True, sep=sep, encoding=encoding, inferSchema=False, quote='"', escape='"',
                         multiLine=True)
    return raw.withColumns({c: F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")) for c in raw.columns})


def read_visit_csv(spark: SparkSession, path: str | list[str], sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Visit extract: standard names, missing markers as null, integer ages and counts."""
    raw = _read_csv(spark, path, sep, encoding)
    df = standardise_columns(raw, VISIT_HEADERS)
    cols = []
    for name in VISIT_COLUMNS:
        if name not in df.columns:
            cols.append(F.lit(None).cast("int" if name in _INT_COLUMNS else "string").alias(name))
        elif name in _INT_COLUMNS:
            cols.append(_int_from_text(name).alias(name))
        else:
            cols.append(null_if_missing(name).alias(name))
    return df.select(*cols)


def extract_name(path: Column) -> Column:
    """The name of an extract: a file, or a folder of that name with the parts of a large one.

    Only the end of the path is searched. This runs for every row, and searching whole paths took longer than reading them.
    """
    return F.regexp_extract(F.substring_index(path, "/", -2), r"([^/]+\.csv|[^/]+$)(?:/[^/]*)?$", 1)


def _dispensing_layout(spark: SparkSession, paths: list[str], sep: str, encoding: str) -> DataFrame:
    raw = _read_csv(spark, paths, sep, encoding)
    df = standardise_columns(raw, DISPENSING_HEADERS)
    cols = []
    for name in DISPENSING_HEADERS.values():
        if name not in df.columns:
            cols.append(F.lit(None).cast("int" if name in _INT_COLUMNS else "string").alias(name))
        elif name in _INT_COLUMNS:
            cols.append(_int_from_text(name).alias(name))
        else:
            cols.append(F.col(name).alias(name))
    return df.select(*cols, extract_name(F.col("_metadata.file_path")).alias("extract_file"))


def _header_of(spark: SparkSession, path: str, sep: str) -> tuple[str, ...]:
    first = spark.read.text(path).limit(1).collect()
    return tuple(first[0][0].split(sep)) if first else ()


def read_dispensing_csvs(spark: SparkSession, paths: Iterable[str], sep: str = ",",
                         encoding: str = "UTF-8") -> DataFrame:
    """Stack dispensing extracts, all repeats kept; dates and doses stay text for the parsers downstream.

    Files are grouped by header layout so that a file with reordered or missing columns (such as one without
    ``DDD``) is bound by name, not by position.
    """
    by_layout: dict[tuple[str, ...], list[str]] = {}
    for p in paths:
        by_layout.setdefault(_header_of(spark, p, sep), []).append(p)
    frames = [_dispensing_layout(spark, ps, sep, encoding) for ps in by_layout.values()]
    if not frames:
        raise FileNotFoundError("no dispensing extract files given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(*DISPENSING_COLUMNS)


def find_dispensing_files(paths: Iterable[str], start_year: int = 2017, end_year: int = 2025) -> list[str]:
    """The synthetic extract and ``pharma_<year>.csv`` for each study year, among the given paths."""
    wanted = {f"pharma_{y}.csv" for y in range(start_year, end_year + 1)} | {"pharma_synthetic.csv"}
    return sorted(p for p in paths if re.split(r"[/\\]", p)[-1] in wanted)
