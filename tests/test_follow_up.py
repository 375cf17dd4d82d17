"""Follow-up analyses on small worked tables with repeats, missing ids and window edges."""

import datetime as dt

from pyspark.sql import functions as F

from toxsurv.functions.codebooks import PLACEHOLDER_PATIENT_ID
from toxsurv.operators import follow_up as fu
from toxsurv.operators import profiles as pf
from toxsurv.operators import trends as tr
from toxsurv.operators import utilisation as ut
from toxsurv.operators.visits import case_cohort

VISIT = "patient_id string, year_month string, diagnosis_code_primary string, disposition_code string"
USE = "patient_id string, drug_class string, dispensing_date timestamp_ntz, is_psychotropic boolean"


def _cases(spark, rows):
    return case_cohort(spark.createDataFrame(rows, VISIT))


def test_repeat_within_twelve_months(spark):
    cases = _cases(spark, [
        ("A", "202001", "T42.4X2A", "1"), ("A", "202001", "T42.4X1A", "1"), ("A", "202101", "T42.4X2A", "1"),
        ("A", "202202", "9694", "1"), ("B", "202001", "9694", "1"), (None, "202001", "9694", "1"),
        (PLACEHOLDER_PATIENT_ID, "202001", "9694", "1"), ("B", "bad", "9694", "1")])
    rows = {(r.intent, r.year): (r.n_episodes, r.n_repeated, r.mean_months) for r in fu.repeat_poisonings(cases).collect()}
    assert rows[("All", 2020)] == (2, 1, 12.0)  # January 2020 to January 2021 is twelve months
    assert rows[("All", 2021)] == (1, 0, None)  # thirteen months to the next
    assert rows[("Accidental (unintentional)", 2020)] == (1, 1, 12.0)
    assert rows[("Not recorded", 2020)] == (1, 0, None)


def test_contacts_in_the_year_before(spark):
    cases = _cases(spark, [("A", "202001", "9694", "1"), ("A", "202001", "9694", "1"), (None, "202001", "9694", "1")])
    contacts = spark.createDataFrame([
        ("A", "2019/01/15 10:00:00", "F32.1"), ("A", "2019/01/14 00:00:00", "F20"), ("A", "2020/01/14 00:00:00", "_"),
        ("A", "2020/01/14 00:00:00", "_"), ("A", "2020/01/15 00:00:00", "F20"), (None, "2020/01/01 00:00:00", "F20"),
    ], "patient_id string, contact_date string, diagnosis_code string")
    rows = fu.outpatient_linkage(cases, contacts).select(
        "patient_id", "n_prior_contacts", "days_since_last_contact", "contact_classes").collect()
    assert sorted(map(tuple, rows), key=str) == [("A", 3, 1, ["Depression"])] * 2 + [(None, 0, None, [])]


def test_discharge_agreement_counts_each_visit_once(spark):
    cases = _cases(spark, [("A", "201912", "T42.4X2A", "2"), ("B", "202001", "T40.1X1A", "1"), (None, "202001", "9694", "1")])
    stays = spark.createDataFrame([
        ("A", "2020/01/31 00:00:00", "_", "9694"), ("A", "2019/12/02 00:00:00", "F32", None), ("A", "2020/02/01 00:00:00", "T401", None),
        ("B", "2020/01/20 00:00:00", "T424", None)],
        "patient_id string, admission_date string, diagnosis_code_primary string, diagnosis_code_secondary string")
    rows = {(r.scope, r.drug_class): tuple(r)[2:6] for r in fu.hospital_discharge_agreement(cases, stays).collect()}
    assert rows == {("all", "benzodiazepine"): (2, 1, 1, 1), ("all", "opioid"): (1, 1, 1, 0), ("all", "total"): (3, 2, 2, 1),
                    ("admitted", "benzodiazepine"): (1, 1, 1, 1), ("admitted", "total"): (1, 1, 1, 1)}
    none = {(r.scope, r.drug_class): r.n_cases for r in fu.hospital_discharge_agreement(cases.limit(0), stays).collect()}
    assert none == {("all", "total"): 0, ("admitted", "total"): 0}


def test_overlap_of_treatment_episodes(spark):
    def row(patient, drug_class, *day):
        return (patient, drug_class, dt.datetime(*day), True)

    use = spark.createDataFrame([
        row("A", "opioid", 2020, 12, 1), row("A", "opioid", 2021, 1, 10), row("A", "opioid", 2021, 1, 10),
        row("A", "opioid", 2021, 4, 11),  # 91 days later: a new episode
        row("A", "stimulant", 2020, 12, 30), row("A", "stimulant", 2021, 1, 2), row("B", "opioid", 2021, 1, 1),
        row(None, "stimulant", 2021, 1, 1)], USE)
    episodes = fu.treatment_episodes(use)
    assert episodes.count() == 4
    rows = sorted(map(tuple, fu.concurrent_treatment(episodes).collect()))
    assert rows == [(2020, "opioid", "stimulant", 1, 2, 100.0, 100.0), (2021, "opioid", "stimulant", 1, 2, 50.0, 100.0)]


def test_new_users_poisoned_within_a_year(spark):
    use = spark.createDataFrame([
        ("A", "opioid", dt.datetime(2019, 1, 15, 8), True), ("A", "opioid", dt.datetime(2020, 1, 1), True),
        ("B", "opioid", dt.datetime(2019, 5, 1), True), ("C", "opioid", dt.datetime(2017, 5, 1), True)], USE)
    cases = _cases(spark, [("A", "201901", "9694", "1"), ("A", "202001", "9694", "1"), ("A", "201912", "9694", "1")])
    rows = list(map(tuple, fu.new_user_poisoning_risk(use, cases).collect()))
    assert rows == [("opioid", 2019, 2, 1, 500.0, 334.0)]  # a case on the first day itself does not count


def test_alert_needs_more_than_the_limit(spark):
    steady = [("F1", 2020, m, True) for m in range(1, 13)] + [("F1", 2021, 1, True), ("F1", 2021, 2, True), ("F1", 2021, 2, True)]
    visits = spark.createDataFrame(steady, "facility_id string, year int, month int, is_intoxication boolean")
    rows = {r.year_month: (r.n_cases, r.upper_limit, r.is_alert) for r in tr.facility_alerts(visits).collect()}
    assert rows["202012"] == (1, None, False)
    assert rows["202101"] == (1, 1.0, False)
    assert rows["202102"] == (2, 1.0, True)


def test_prescribing_summary_worked(spark):
    flags = ["benzodiazepine", "z_drug", "opioid", "antidepressant", "stimulant", "psychotropic"]
    rows = [("A", 2020, 30, "F"), ("A", 2020, 30, "F"), ("A", 2021, 31, None), ("B", None, None, "M"), (None, 2020, 60, "M")]
    df = spark.createDataFrame(rows, "patient_id string, year int, age_years int, sex string")
    df = df.withColumns({f"is_{f}": F.lit(f == "opioid") for f in flags})
    out = {(r.level, r.year): r for r in ut.prescribing_summary(df).collect()}
    assert set(out) == {("all", None), ("year", None), ("year", 2020), ("year", 2021)}
    whole = out[("all", None)]
    assert (whole.n_dispensings, whole.n_patients, whole.n_opioid, whole.n_z_drug) == (5, 2, 5, 0)
    assert (whole.mean_age, whole.median_age, whole.prop_female) == (37.75, 30.5, 0.5)
    assert out[("year", 2020)].n_patients == 1 and out[("year", 2021)].prop_female is None
    assert out[("year", None)].mean_age is None


def test_repeated_rows_tell_null_from_empty(spark):
    base = ("A", "202001", 30, "F", "F", "T424")
    df = spark.createDataFrame([(*base, None), (*base, ""), (*base, "")],
                               "patient_id string, year_month string, age_years int, sex_registry string, sex_flow string, "
                               "diagnosis_code_primary string, disposition_code string")
    assert {r.check: r.n_rows for r in pf.visit_quality_report(df).collect()}["repeated_row"] == 1
