"""What happens to patients over time: repeat poisonings, later hospital stays, psychiatric care and treatment overlap.

Every job first reduces its tables to one row per patient and day, month or year, combined before the shuffle, and
joins only those, so a patient or a missing id that holds a large share of the rows brings few rows to any task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toxsurv.functions import icd
from toxsurv.functions.cleaning import is_patient, parse_timestamp, patient_or_null, safe_pct
from toxsurv.operators.linkage import attach_to_cases, case_patients, pairs_in_window, window_keys
from toxsurv.operators.trends import NO_INTENT
from toxsurv.operators.visits import is_admitted

LAST_STUDY_YEAR = 2025


def _month_index(day: str | Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day)


def repeat_poisonings(cases: DataFrame, within_months: int = 12, last_year: int = LAST_STUDY_YEAR) -> DataFrame:
    """Poisoning episodes (patient and month) per intent and year, and how many are followed by another within a year.

    ``All`` counts every episode once; an episode with cases of several intents counts under each of them. Years from
    ``last_year`` on are marked incomplete, as their episodes lack a full year of follow-up.
    """
    dated = cases.filter(is_patient("patient_id") & F.col("presentation_date").isNotNull())
    episodes = dated.groupBy("patient_id", _month_index("presentation_date").alias("_m")).agg(
        F.first("year").alias("year"), F.collect_set(F.coalesce("intent", F.lit(NO_INTENT))).alias("_intents"))
    months = F.lead("_m").over(Window.partitionBy("patient_id").orderBy("_m")) - F.col("_m")
    rows = episodes.withColumn("_months", months).withColumn("_months", F.when(F.col("_months") <= within_months, F.col("_months")))
    rows = rows.select(F.explode(F.array_append("_intents", F.lit("All"))).alias("intent"), "year", "_months")
    agg = rows.groupBy("intent", "year").agg(
        F.count(F.lit(1)).alias("n_episodes"), F.count("_months").alias("n_repeated"), F.avg("_months").alias("mean_months"))
    return agg.select("intent", F.col("year").cast("int").alias("year"), "n_episodes", "n_repeated",
                      safe_pct("n_repeated", "n_episodes").alias("pct_repeated"), "mean_months",
                      (F.col("year") < last_year).alias("is_complete"))


def time_to_next_poisoning(cases: DataFrame, first_year: int = 2017, last_year: int = LAST_STUDY_YEAR) -> DataFrame:
    """Share of poisoned patients who stay free of another poisoning, by months since the first (Kaplan-Meier curves).

    A patient is followed from the month of the first poisoning to the next month with one, or else to the end of the study,
    and then no longer counts as at risk. The curves are apart for each intent of the first month; ``All`` holds everyone.
    ``std_error`` is Greenwood's, null once nobody is left.
    """
    dated = cases.filter(is_patient("patient_id") & F.year("presentation_date").between(first_year, last_year))
    months = dated.groupBy("patient_id", _month_index("presentation_date").alias("_m")).agg(
        F.collect_set(F.coalesce("intent", F.lit(NO_INTENT))).alias("_intents"))
    # At most one entry for each month of the study.
    patients = months.groupBy("patient_id").agg(F.array_sort(F.collect_list(F.struct("_m", "_intents"))).alias("_seen"))
    first, following = F.col("_seen")[0], F.try_element_at("_seen", F.lit(2))["_m"]
    rows = patients.select(F.explode(F.array_append(first["_intents"], F.lit("All"))).alias("intent"),
                           (F.coalesce(following, F.lit(12 * last_year + 12)) - first["_m"]).alias("months"), following.isNotNull().alias("_event"))
    ends = rows.groupBy("intent", "months").agg(F.count("*").alias("_n"), F.count_if("_event").alias("_events"))
    every = ends.groupBy("intent").agg(F.max("months").alias("_last")).filter("_last > 0").select(
        "intent", F.explode(F.sequence(F.lit(1), F.col("_last"))).alias("months"))
    curve = every.join(ends, ["intent", "months"], "left").fillna(0, ["_n", "_events"])
    later = Window.partitionBy("intent").orderBy(F.desc("months"))
    so_far = Window.partitionBy("intent").orderBy("months")
    curve = curve.withColumn("n_at_risk", F.sum("_n").over(later)).withColumn("n_events", F.col("_events"))
    curve = curve.withColumn("survival", F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(so_far))
    spread = F.sum(F.try_divide(F.col("n_events"), F.col("n_at_risk") * (F.col("n_at_risk") - F.col("n_events")))).over(so_far)
    return curve.select("intent", "months", "n_at_risk", "n_events", "survival",
                        F.when(F.col("survival") > 0, F.col("survival") * F.sqrt(spread)).alias("std_error"))


def missed_poisonings(cases: DataFrame, discharges: DataFrame) -> DataFrame:
    """Patients admitted with a poisoning per year, with an estimate of those that neither source shows.

    Emergency visits and hospital stays each name some of the patients. How many they share tells how many both miss, if
    they find patients independently (Chapman's capture-recapture estimate).
    """
    visits = cases.filter(is_patient("patient_id") & is_admitted()).select("patient_id", "year", F.lit(True).alias("_ed"), F.lit(False).alias("_stay"))
    stays = discharges.filter(is_patient("patient_id")).select(
        "patient_id", F.year(parse_timestamp("admission_date")).alias("year"),
        icd.clean_code("diagnosis_code_primary").alias("_c1"), icd.clean_code("diagnosis_code_secondary").alias("_c2"))
    stays = stays.filter(icd.is_poisoning("_c1") | icd.is_poisoning("_c2")).select("patient_id", "year", F.lit(False).alias("_ed"), F.lit(True).alias("_stay"))
    patients = visits.unionByName(stays).filter(F.col("year").isNotNull()).groupBy("year", "patient_id").agg(
        F.bool_or("_ed").alias("_ed"), F.bool_or("_stay").alias("_stay"))
    agg = patients.groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count_if("_ed").alias("n_ed"), F.count_if("_stay").alias("n_hospital"), F.count_if(F.col("_ed") & F.col("_stay")).alias("n_both"))
    e, h, b = (F.col(c).cast("double") for c in ("n_ed", "n_hospital", "n_both"))
    estimated = (e + 1) * (h + 1) / (b + 1) - 1
    return agg.select("*", estimated.alias("n_estimated"), F.greatest(estimated - (e + h - b), F.lit(0.0)).alias("n_missed"),
                      F.sqrt((e + 1) * (h + 1) * (e - b) * (h - b) / ((b + 1) * (b + 1) * (b + 2))).alias("std_error"))


def outpatient_linkage(cases: DataFrame, contacts: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Every case row with the patient's outpatient psychiatric contacts in the ``lookback_days`` before it.

    The presentation date is imputed as the 15th, so contacts on days 1-14 of the case month count as prior. Cases
    without a usable id or month have no contacts.
    """
    own = contacts.join(case_patients(cases), "patient_id", "left_semi")
    own = own.select("patient_id", F.to_date(parse_timestamp("contact_date")).alias("day"), icd.clean_code("diagnosis_code").alias("_code"))
    labelled = own.withColumn("_class", icd.mental_health_labels("_code")["diagnosis_class"])
    daily = labelled.groupBy("patient_id", "day", "_class").agg(F.count(F.lit(1)).alias("_n"))
    per_key = pairs_in_window(window_keys(cases, lookback_days), daily, "day").groupBy("patient_id", "presentation_date").agg(
        F.lit(True).alias("had_prior_contact"), F.sum("_n").alias("n_prior_contacts"),
        F.datediff("presentation_date", F.max("day")).alias("days_since_last_contact"),
        F.array_sort(F.collect_set("_class")).alias("contact_classes"))
    return attach_to_cases(cases, per_key, {
        "had_prior_contact": F.lit(False), "n_prior_contacts": F.lit(0).cast("long"),
        "days_since_last_contact": F.lit(None).cast("int"), "contact_classes": F.array().cast("array<string>")})


def _stays_by_visit_month(discharges: DataFrame) -> DataFrame:
    """Per patient and visit month: the stays that begin in that month or the next, as one row."""
    stays = discharges.filter(is_patient("patient_id")).select(
        "patient_id", _month_index(parse_timestamp("admission_date")).alias("_m"),
        icd.clean_code("diagnosis_code_primary").alias("_c1"), icd.clean_code("diagnosis_code_secondary").alias("_c2"))
    first, second = icd.basic_labels("_c1")["drug_class"], icd.basic_labels("_c2")["drug_class"]
    stays = stays.filter(F.col("_m").isNotNull()).select("patient_id", "_m", F.array_compact(F.array(first, second)).alias("_classes"))
    monthly = stays.select("patient_id", F.explode(F.array(F.col("_m"), F.col("_m") - 1)).alias("_m"),
                           F.explode_outer("_classes").alias("_class"))
    return monthly.groupBy("patient_id", "_m").agg(F.lit(True).alias("_stay"), F.collect_set("_class").alias("_classes"))


def hospital_discharge_agreement(cases: DataFrame, discharges: DataFrame) -> DataFrame:
    """Poisoning cases that hospital discharge records confirm, per scope and drug class and in total.

    Recorded: a stay of the patient begins in the visit's month or the next. Confirmed: such a stay has a poisoning
    code. Same class: such a stay has a code of the visit's class. A visit counts once, however many stays match.
    """
    grouped = cases.groupBy(patient_or_null("patient_id").alias("patient_id"), _month_index("presentation_date").alias("_m"),
                            "drug_class", is_admitted().alias("_admitted")).agg(F.count(F.lit(1)).alias("n"))
    found = grouped.join(_stays_by_visit_month(discharges), ["patient_id", "_m"], "left")
    hits = {"n_cases": F.lit(True), "n_recorded": F.col("_stay"), "n_confirmed": F.size("_classes") > 0,
            "n_same_class": F.array_contains("_classes", F.col("drug_class"))}
    counted = found.select("drug_class", "_admitted", *[F.when(hit, F.col("n")).otherwise(0).alias(name) for name, hit in hits.items()])
    scopes = F.when(F.col("_admitted"), F.array(F.lit("all"), F.lit("admitted"))).otherwise(F.array(F.lit("all")))
    rows = counted.withColumn("scope", F.explode(scopes)).withColumn(
        "drug_class", F.explode(F.array("drug_class", F.lit("total")))).select("scope", "drug_class", *hits)
    # The total rows are there even when no visit is.
    zero = cases.sparkSession.range(1).select(
        F.explode(F.array(F.lit("all"), F.lit("admitted"))).alias("scope"), F.lit("total").alias("drug_class"),
        *[F.lit(0).cast("long").alias(name) for name in hits])
    agg = rows.unionByName(zero).groupBy("scope", "drug_class").agg(*[F.sum(name).alias(name) for name in hits])
    return agg.select("*", *[safe_pct(f"n_{name}", "n_cases").alias(f"pct_{name}") for name in ("recorded", "confirmed", "same_class")])


def _psychotropic_use(prepared: DataFrame) -> DataFrame:
    return prepared.filter(F.col("is_psychotropic") & is_patient("patient_id") & F.col("dispensing_date").isNotNull())


def psychiatric_service_use(prepared: DataFrame, contacts: DataFrame) -> DataFrame:
    """Psychotropic prescribing per class and year, apart for patients with and without a psychiatric contact that year."""
    yearly = _psychotropic_use(prepared).groupBy("patient_id", "drug_class", "year").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("ddd").alias("_ddd"))
    seen = contacts.filter(is_patient("patient_id")).select(
        "patient_id", F.year(parse_timestamp("contact_date")).alias("year")).distinct().withColumn("_seen", F.lit(True))
    flagged = yearly.join(seen, ["patient_id", "year"], "left").withColumn("has_contact", F.coalesce("_seen", F.lit(False)))
    agg = flagged.groupBy("drug_class", "year", "has_contact").agg(
        F.count(F.lit(1)).alias("n_patients"), F.sum("_n").alias("n_prescriptions"),
        F.coalesce(F.sum("_ddd"), F.lit(0.0)).alias("total_ddd"))
    before = Window.partitionBy("drug_class", "has_contact").orderBy("year").rangeBetween(-1, -1)
    agg = agg.withColumn("_prev", F.first("total_ddd").over(before))
    return agg.select(
        "drug_class", F.col("year").cast("int").alias("year"), "has_contact", "n_patients", "n_prescriptions", "total_ddd",
        (F.col("total_ddd") / F.col("n_patients")).alias("ddd_per_patient"),
        safe_pct("n_patients", F.sum("n_patients").over(Window.partitionBy("drug_class", "year"))).alias("pct_patients"),
        F.when(F.col("_prev") > 0, (F.col("total_ddd") - F.col("_prev")) / F.col("_prev") * 100).alias("ddd_growth"))


def new_user_poisoning_risk(prepared: DataFrame, cases: DataFrame, first_start: str = "2018-01-01",
                            last_start: str = "2024-12-31", follow_up_days: int = 365) -> DataFrame:
    """Patients who start a psychotropic class, by year of their first dispensing, and how many are poisoned within a year.

    The default start dates leave a year of the study period before each start, to tell new users from old ones, and
    a year after it.
    """
    starts = _psychotropic_use(prepared).groupBy("patient_id", "drug_class").agg(
        F.to_date(F.min("dispensing_date")).alias("_start")).filter(F.col("_start").between(first_start, last_start))
    # One case date a month at most, so a patient's list stays short.
    dates = cases.filter(is_patient("patient_id") & F.col("presentation_date").isNotNull()).groupBy("patient_id").agg(
        F.collect_set("presentation_date").alias("_dates"))
    waits = F.transform("_dates", lambda day: F.datediff(day, "_start"))
    followed = starts.join(dates, "patient_id", "left").withColumn(
        "_days", F.array_min(F.filter(waits, lambda days: days.between(1, follow_up_days))))
    agg = followed.groupBy("drug_class", F.year("_start").alias("start_year")).agg(
        F.count(F.lit(1)).alias("n_starters"), F.count("_days").alias("n_poisoned"), F.avg("_days").alias("mean_days"))
    return agg.select("drug_class", "start_year", "n_starters", "n_poisoned",
                      (F.col("n_poisoned") * 1000.0 / F.col("n_starters")).alias("per_1000"), "mean_days")


def treatment_episodes(prepared: DataFrame, max_gap_days: int = 90) -> DataFrame:
    """Runs of a patient's dispensing days of one psychotropic class with at most ``max_gap_days`` between neighbours."""
    days = _psychotropic_use(prepared).select("patient_id", "drug_class", F.to_date("dispensing_date").alias("_day")).distinct()
    in_order = Window.partitionBy("patient_id", "drug_class").orderBy("_day")
    opens = F.coalesce(F.datediff("_day", F.lag("_day").over(in_order)) > max_gap_days, F.lit(True))
    runs = days.withColumn("_opens", opens.cast("int")).withColumn("_run", F.sum("_opens").over(in_order))
    return runs.groupBy("patient_id", "drug_class", "_run").agg(
        F.min("_day").alias("first_day"), F.max("_day").alias("last_day")).drop("_run")


def concurrent_treatment(episodes: DataFrame) -> DataFrame:
    """Patients and days per year on which treatment episodes of two classes overlap."""
    def years(first: str, last: str) -> Column:
        return F.explode(F.sequence(F.year(first), F.year(last)))

    a, b = episodes.alias("a"), episodes.alias("b")
    both = a.join(b, (F.col("a.patient_id") == F.col("b.patient_id")) & (F.col("a.drug_class") < F.col("b.drug_class"))
                  & (F.col("a.first_day") <= F.col("b.last_day")) & (F.col("b.first_day") <= F.col("a.last_day")))
    both = both.select("a.patient_id", F.col("a.drug_class").alias("class_a"), F.col("b.drug_class").alias("class_b"),
                       F.greatest("a.first_day", "b.first_day").alias("_from"), F.least("a.last_day", "b.last_day").alias("_to"))
    both = both.withColumn("year", years("_from", "_to"))
    # Episodes of one class never overlap, so neither do these spans: their lengths add up to days.
    days = F.datediff(F.least("_to", F.make_date("year", F.lit(12), F.lit(31))), F.greatest("_from", F.make_date("year", F.lit(1), F.lit(1)))) + 1
    per_patient = both.groupBy("year", "class_a", "class_b", "patient_id").agg(F.sum(days).alias("_days"))
    pairs = per_patient.groupBy("year", "class_a", "class_b").agg(
        F.count(F.lit(1)).alias("n_patients"), F.sum("_days").alias("n_days"))
    treated = episodes.withColumn("year", years("first_day", "last_day")).groupBy("year", "drug_class").agg(
        F.count_distinct("patient_id").alias("_treated"))
    for side in ("a", "b"):
        total = treated.select("year", F.col("drug_class").alias(f"class_{side}"), F.col("_treated").alias(f"_{side}"))
        pairs = pairs.join(total, ["year", f"class_{side}"])
    return pairs.select("year", "class_a", "class_b", "n_patients", "n_days", safe_pct("n_patients", "_a").alias("pct_of_a"),
                        safe_pct("n_patients", "_b").alias("pct_of_b"))
