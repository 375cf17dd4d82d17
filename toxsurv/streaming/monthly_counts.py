"""Monthly dispensing and patient counts per drug class, kept current as extract files land.

One stream reads the landing folder and keeps two published tables. ``patients`` holds, for each delivery, how often a
patient was dispensed a class in a month. ``counts`` holds the result: only the months that a delivery has rows in are counted
anew, from ``patients``, so a late row revises the month of its own dispensing date and little else is read.

A delivery is all that landed since the last one. An extract that lands as many files is counted once, as a whole: counting
after each of its files would read the months of the extract again for every file.

Readers of ``counts`` always see the state after a whole delivery. The stream's progress is checkpointed. A delivery that was
being read when the job stopped is read again, and then takes the place of what the first attempt left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from toxsurv.functions.cleaning import patient_or_null
from toxsurv.operators.dispensings import enrich_dispensings
from toxsurv.sources.published import is_published, publish, published

KEYS = ["year_month", "drug_class"]
COUNTS = "year_month string, drug_class string, n_prescriptions long, n_patients long"


def _among(column: str, values: set) -> F.Column:
    """Rows whose ``column`` holds one of ``values``, where None stands for null."""
    known = F.coalesce(F.col(column).isin([v for v in values if v is not None]), F.lit(False))
    return known | F.col(column).isNull() if None in values else known


def _counted(out_dir: str):
    def update(batch: DataFrame, batch_id: int) -> None:
        spark, written = batch.sparkSession, Observation()
        seen = enrich_dispensings(batch).groupBy("year", *KEYS, patient_or_null("patient_id").alias("patient")).agg(F.count("*").alias("n"))
        # The months, few as they are, are noted while the rows are written, so that a delivery is read and parsed once.
        seen = seen.observe(written, F.collect_set(F.struct("year", "year_month")).alias("months"))
        patients = publish(seen, f"{out_dir}/patients", ["year"], delivery=f"batch-{batch_id}")
        months = written.get["months"]
        revised = _among("year_month", {row.year_month for row in months})
        counts = patients.filter(_among("year", {row.year for row in months}) & revised).groupBy(*KEYS).agg(
            F.sum("n").alias("n_prescriptions"), F.count_distinct("patient").alias("n_patients"))
        publish(published(spark, f"{out_dir}/counts").filter(~revised).unionByName(counts), f"{out_dir}/counts")
    return update


def start_monthly_counts(spark: SparkSession, landing_dir: str, out_dir: str, schema: StructType,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream over all files below ``landing_dir``; ``available_now`` reads those present and then stops."""
    if not is_published(spark, f"{out_dir}/counts"):
        publish(spark.createDataFrame([], COUNTS), f"{out_dir}/counts")
    arriving = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(landing_dir)
    writer = arriving.writeStream.foreachBatch(_counted(out_dir)).option("checkpointLocation", f"{out_dir}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def monthly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts after the last delivery: every (month, class) with rows, 0 patients where only unusable ids were seen."""
    return published(spark, f"{out_dir}/counts")


def run_monthly_counts(spark: SparkSession, landing_dir: str, out_dir: str, schema: StructType) -> DataFrame:
    """Read every new file in the landing folder, then return the counts."""
    start_monthly_counts(spark, landing_dir, out_dir, schema).awaitTermination()
    return monthly_counts(spark, out_dir)
