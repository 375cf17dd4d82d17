"""The labelled inputs that the queries share, built lazily from a folder of tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from toxsurv.operators import dispensings as dp
from toxsurv.operators import visits as vs
from toxsurv.sources import tables
from toxsurv.sources.lookup import read_area_lookup


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_visits(spark, data_dir)


def enriched_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.enrich_visits(visits(spark, data_dir))


def urban_flags(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The urban flag of each municipality; none if the folder has no lookup, which is optional."""
    try:
        return read_area_lookup(tables.read_area_lookup_table(spark, data_dir))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def with_strata(visits: DataFrame, flags: DataFrame | None) -> DataFrame:
    """Enriched visits with the stratum columns: sex, age group, residence type (and facility as given)."""
    df = vs.add_residence_type(vs.add_age_group(vs.enrich_visits(visits)), flags)
    return df.withColumn("sex", vs.sex_stratum("sex_registry"))


def stratified_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_strata(visits(spark, data_dir), urban_flags(spark, data_dir))


def cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.case_cohort(visits(spark, data_dir))


def dispensings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_dispensings(spark, data_dir)


def parsed_dispensings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dp.parse_dispensings(dispensings(spark, data_dir))


def enriched_dispensings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dp.enrich_dispensings(parsed_dispensings(spark, data_dir), parsed=True)


def prepared_dispensings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dp.prepare_dispensings(parsed_dispensings(spark, data_dir), parsed=True)


STRATUM_DIMENSIONS = {"sex": "sex", "age_group": "age_group", "residence_type": "residence_type"}
FACILITY_DIMENSION = {"facility_id": "facility_id"}
