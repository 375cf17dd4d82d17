"""Controls for poisoned patients: never-poisoned ones seen at the same facility in the same month, of one sex and age group.

Matching runs in passes over small tables of patients, each written before the next starts. In a pass every free control
offers itself to one group that still needs controls, and each group pairs its open cases with the offers in a fixed
order. Only patient ids and hashes of them decide, so the result depends on neither row order nor partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxsurv.functions.cleaning import age_group, is_patient, safe_pct, valid_month
from toxsurv.functions.codebooks import UNKNOWN_AGE_GROUP
from toxsurv.operators.visits import label_poisoning_basic

GROUP = ["year_month", "facility_id", "sex", "age_group"]


def _matchable(visits: DataFrame) -> DataFrame:
    """Distinct (patient, group, poisoned there) of the visits with everything that matching needs."""
    rows = label_poisoning_basic(visits).select(
        "patient_id", valid_month("year_month").alias("year_month"), "facility_id", F.col("sex_registry").alias("sex"),
        age_group("age_years").alias("age_group"), "is_intoxication")
    kept = rows.filter(F.col("year_month").isNotNull() & F.col("facility_id").isNotNull() & F.col("sex").isin("F", "M")
                       & (F.col("age_group") != UNKNOWN_AGE_GROUP))
    return kept.groupBy("patient_id", *GROUP).agg(F.bool_or("is_intoxication").alias("poisoned_there"))


def match_controls(visits: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row for each poisoned patient: id, the group of the first such visit, and a control's id or null.

    Nobody is a control twice, and a case stays without one only if nobody who fits is free. ``keep`` writes a table and
    reads it back.
    """
    usable = visits.filter(is_patient("patient_id"))
    poisoned = label_poisoning_basic(usable).filter("is_intoxication").select("patient_id").distinct()
    seen = keep(_matchable(usable))
    cases = seen.filter("poisoned_there").groupBy(F.col("patient_id").alias("case_patient_id")).agg(F.min(F.struct(*GROUP)).alias("g"))
    cases = keep(cases.select("case_patient_id", "g.*"))
    free = keep(seen.join(poisoned, "patient_id", "left_anti").join(cases.select(*GROUP).distinct(), GROUP, "left_semi").select("patient_id", *GROUP))
    open_cases, pairs = cases, None
    while True:
        offers = free.join(open_cases.select(*GROUP).distinct(), GROUP, "left_semi").groupBy(F.col("patient_id").alias("control_patient_id")).agg(
            F.min(F.struct(F.xxhash64("patient_id", *GROUP).alias("order"), *GROUP)).alias("o")).select("control_patient_id", "o.*")
        turn = Window.partitionBy(*GROUP)
        offers = offers.withColumn("turn", F.row_number().over(turn.orderBy("order", "control_patient_id")))
        waiting = open_cases.withColumn("turn", F.row_number().over(turn.orderBy(F.xxhash64("case_patient_id"), "case_patient_id")))
        new = keep(waiting.join(offers, [*GROUP, "turn"]).select("case_patient_id", "control_patient_id"))
        if new.isEmpty():
            break
        pairs = new if pairs is None else pairs.unionByName(new)
        open_cases = keep(open_cases.join(new, "case_patient_id", "left_anti"))
        free = keep(free.join(new.select(F.col("control_patient_id").alias("patient_id")), "patient_id", "left_anti"))
    if pairs is None:
        return cases.withColumn("control_patient_id", F.lit(None).cast("string"))
    return cases.join(pairs, "case_patient_id", "left")


def with_earlier_treatment(matched: DataFrame, prepared: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Add the psychotropic classes that case and control were dispensed in the ``lookback_days`` before the 15th."""
    day = F.make_date(F.substring("year_month", 1, 4).cast("int"), F.substring("year_month", 5, 2).cast("int"), F.lit(15))
    people = matched.select("case_patient_id", day.alias("date"), F.explode(F.array("case_patient_id", "control_patient_id")).alias("patient_id"))
    people = people.filter(F.col("patient_id").isNotNull())
    use = prepared.filter(F.col("is_psychotropic") & is_patient("patient_id")).join(people.select("patient_id").distinct(), "patient_id", "left_semi")
    use = use.select("patient_id", "drug_class", F.to_date("dispensing_date").alias("day")).filter(F.col("day").isNotNull()).distinct()
    hits = people.join(use, "patient_id").filter((F.col("day") < F.col("date")) & (F.col("day") >= F.date_sub("date", lookback_days)))
    found = hits.groupBy("case_patient_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("patient_id") == F.col("case_patient_id"), F.col("drug_class")))).alias("case_classes"),
        F.array_sort(F.collect_set(F.when(F.col("patient_id") != F.col("case_patient_id"), F.col("drug_class")))).alias("control_classes"))
    none = F.array().cast("array<string>")
    return matched.join(found, "case_patient_id", "left").select(
        "case_patient_id", *GROUP, "control_patient_id", F.coalesce("case_classes", none).alias("case_classes"),
        F.when(F.col("control_patient_id").isNotNull(), F.coalesce("control_classes", none)).alias("control_classes"))


def matched_odds_ratios(treated: DataFrame) -> DataFrame:
    """Per class: pairs with only the case treated, pairs with only the control treated, and their ratio."""
    sides = treated.filter(F.col("control_patient_id").isNotNull()).select(
        F.array_except("case_classes", "control_classes").alias("case_only"), F.array_except("control_classes", "case_classes").alias("control_only"))
    rows = sides.select(F.explode("case_only").alias("drug_class"), F.lit(1).alias("c"), F.lit(0).alias("k")).unionByName(
        sides.select(F.explode("control_only").alias("drug_class"), F.lit(0).alias("c"), F.lit(1).alias("k")))
    agg = rows.groupBy("drug_class").agg(F.sum("c").alias("n_case_only"), F.sum("k").alias("n_control_only"))
    return agg.withColumn("odds_ratio", safe_pct("n_case_only", "n_control_only") / 100)
