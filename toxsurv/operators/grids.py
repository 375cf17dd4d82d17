"""Small helpers for the dimension grids that trend tables are built on.

These run on already aggregated tables (classes by years or months), whose size is bounded by the code
lists and the calendar, never by the number of visits or dispensings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def zero_fill(counts: DataFrame, keys: Sequence[str], axis: str, value: str,
              within: Sequence[str] = ()) -> DataFrame:
    """Give every key every axis value seen within its ``within`` group, with 0 where it had no row."""
    group = Window.partitionBy(*within) if within else Window.partitionBy()
    per_key = counts.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(axis), F.col(value)))).alias("_cells")
    )
    per_key = per_key.withColumn(
        "_axis", F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.map_keys("_cells")).over(group))))
    )
    return per_key.select(
        *keys, F.explode("_axis").alias(axis), "_cells"
    ).select(*keys, axis, F.coalesce(F.try_element_at("_cells", F.col(axis)), F.lit(0)).cast("long").alias(value))


def month_fill(counts: DataFrame, keys: Sequence[str], month: str, value: str) -> DataFrame:
    """Give every key every month from the first to the last month in the whole table, 0 where absent."""
    everywhere = Window.partitionBy()
    per_key = counts.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(month), F.col(value)))).alias("_cells"),
        F.min(month).alias("_lo"), F.max(month).alias("_hi"),
    )
    per_key = per_key.withColumns({"_first": F.min("_lo").over(everywhere), "_last": F.max("_hi").over(everywhere)})
    months = F.sequence(F.col("_first"), F.col("_last"), F.expr("INTERVAL 1 MONTH"))
    return per_key.select(*keys, F.explode(months).alias(month), "_cells", "_first").select(
        *keys, month, "_first", F.coalesce(F.try_element_at("_cells", F.col(month)), F.lit(0)).cast("long").alias(value)
    )


def rank_within(df: DataFrame, partition: Sequence[str], metric: str, name: str, out: str = "rank") -> DataFrame:
    """1 for the highest metric within the partition, nulls last, ties by name ascending."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return df.withColumn(out, F.row_number().over(w.orderBy(F.desc_nulls_last(metric), F.asc(name))))


def one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames side by side, without a join."""
    tagged = [f.select(F.struct(*f.columns).alias(f"_p{i}")) for i, f in enumerate(frames)]
    stacked = tagged[0]
    for t in tagged[1:]:
        stacked = stacked.unionByName(t, allowMissingColumns=True)
    combined = stacked.agg(*[F.first(f"_p{i}", ignorenulls=True).alias(f"_p{i}") for i in range(len(frames))])
    return combined.select(*[F.col(f"_p{i}.{c}").alias(c) for i, f in enumerate(frames) for c in f.columns])


def growth(current: Column, previous: Column) -> Column:
    """Year-on-year growth in percent; null when the previous count is 0 or missing."""
    return F.when(previous != 0, (current - previous) / previous * F.lit(100.0))
