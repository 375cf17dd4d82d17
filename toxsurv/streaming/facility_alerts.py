"""Facility alerts kept current while emergency visits arrive.

The stream counts poisoning cases per facility and month. These counts are its whole state, bounded by facilities and
calendar months however many visits arrive, and kept in Spark's state store beside the stream's progress: after a stop it
goes on without losing or repeating a visit. After each delivery the alerts are worked out from all counts and published,
so a late visit revises its own month and the limits of the months after it.

A delivery is what arrived since the last one, up to a volume of data. Files don't make deliveries: each delivery has a fixed
cost for the state and for publishing, and a large table comes in any number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from toxsurv.operators.trends import alerts_from_counts, facility_month_cases
from toxsurv.operators.visits import enrich_visits
from toxsurv.sources.published import is_published, publish, published

DELIVERY_BYTES = 128 * 1024 ** 2


def start_facility_alerts(spark: SparkSession, visits_path: str, out_dir: str, schema: StructType,
                          delivery_bytes: int = DELIVERY_BYTES, available_now: bool = True) -> StreamingQuery:
    """Start the stream over the visit files in ``visits_path``; ``available_now`` reads those present and then stops.

    Files that arrive together are one delivery, cut where it exceeds ``delivery_bytes``.
    """
    table = f"{out_dir}/alerts"

    def publish_alerts(counts: DataFrame, batch_id: int) -> None:
        publish(alerts_from_counts(counts), table)

    if not is_published(spark, table):
        none = facility_month_cases(enrich_visits(spark.createDataFrame([], schema)))
        publish(alerts_from_counts(none), table)
    arriving = (spark.readStream.schema(schema).option("maxBytesPerTrigger", delivery_bytes)
                .option("recursiveFileLookup", True).parquet(visits_path))
    writer = (facility_month_cases(enrich_visits(arriving)).writeStream.outputMode("complete").foreachBatch(publish_alerts)
              .option("checkpointLocation", f"{out_dir}/_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def facility_alerts_now(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts after the last delivery."""
    return published(spark, f"{out_dir}/alerts")


def run_facility_alerts(spark: SparkSession, visits_path: str, out_dir: str, schema: StructType) -> DataFrame:
    """Read every new visit file, then return the alerts."""
    start_facility_alerts(spark, visits_path, out_dir, schema).awaitTermination()
    return facility_alerts_now(spark, out_dir)
