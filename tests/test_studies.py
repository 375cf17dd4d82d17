"""Studies write their tables, and reruns replace rather than duplicate."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from toxsurv.functions.cleaning import month_year, parse_timestamp
from toxsurv.plans import studies as st
from toxsurv.sources.published import published
from toxsurv.sources.tables import read_dispensings, read_visits


def last_run(spark, data_dir, study, out):
    return max(glob.glob(st.study_dir(spark, data_dir, study, out) + "/run-*"))


def test_staged_dispensings_hold_exactly_their_input(spark, sf001, scratch_dir):
    """Made-up folders of one name: neither another input nor a year that disappears leaves rows behind."""
    out = os.path.join(scratch_dir, "out_exact")
    table = read_dispensings(spark, sf001)
    for name, rows in (("a", table.limit(300)), ("b", table.limit(40))):
        rows.write.parquet(f"{scratch_dir}/{name}/same/dispensings.parquet")
    first = st.dispensing_load(spark, f"{scratch_dir}/a/same", out)
    assert st.dispensing_load(spark, f"{scratch_dir}/b/same", out).count() == 40
    shutil.copytree(f"{scratch_dir}/b/same", f"{scratch_dir}/c/same")
    fewer = table.where("extract_file = 'pharma_2019.csv'").limit(25)
    fewer.write.mode("overwrite").parquet(f"{scratch_dir}/b/same/dispensings.parquet")
    assert st.dispensing_load(spark, f"{scratch_dir}/b/same", out).count() == 25
    assert first.count() == 300


def test_rerun_replaces_what_readers_see(spark, sf001, scratch_dir):
    """Made-up input folder whose visits change between two loads."""
    out, folder = os.path.join(scratch_dir, "out_visits"), f"{scratch_dir}/changing"
    rows = read_visits(spark, sf001)
    rows.limit(50).write.parquet(f"{folder}/ed_visits.parquet")
    first = st.visit_load(spark, folder, out)
    rows.limit(20).write.mode("overwrite").parquet(f"{folder}/ed_visits.parquet")
    second = st.visit_load(spark, folder, out)
    table = published(spark, st.visits_table(spark, folder, out))
    assert (first.count(), second.count(), table.count()) == (50, 20, 20)
    assert table.columns == st.PROCESSED_VISIT_COLUMNS


def test_dispensing_load_rerun_leaves_no_duplicates(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "out_rx")
    n = read_dispensings(spark, sf001).count()
    assert st.dispensing_load(spark, sf001, out).count() == n
    staged = st.dispensing_load(spark, sf001, out)
    table = st.dispensings_table(spark, sf001, out)
    assert staged.count() == n == published(spark, table).count()
    monthly = published(spark, f"{table}_monthly")
    assert monthly.agg(F.sum("n_prescriptions")).collect()[0][0] == n


def test_loads_of_empty_tables(spark, sf001, scratch_dir):
    out, folder = os.path.join(scratch_dir, "out_empty"), f"{scratch_dir}/empty"
    read_visits(spark, sf001).limit(0).write.parquet(f"{folder}/ed_visits.parquet")
    read_dispensings(spark, sf001).limit(0).write.parquet(f"{folder}/dispensings.parquet")
    assert st.visit_load(spark, folder, out).count() == 0
    assert st.dispensing_load(spark, folder, out).count() == 0
    assert st.dispensing_revisions(spark, folder, out).count() == 0


def test_quality_reports_quarantine_rows(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "out_quality")
    report = {r["check"]: r["n_rows"] for r in st.visit_quality_report(spark, sf001, out).collect()}
    quarantine = spark.read.parquet(last_run(spark, sf001, "visit_quality", out) + "/quarantine_bad_month")
    assert quarantine.count() == report["bad_month"]
    assert quarantine.filter(month_year("year_month").isNotNull()).count() == 0
    assert quarantine.columns == read_visits(spark, sf001).columns
    rx_report = {r["check"]: r["n_rows"] for r in st.dispensing_quality_report(spark, sf001, out).collect()}
    rx_q = spark.read.parquet(last_run(spark, sf001, "dispensing_quality", out) + "/quarantine_bad_dispensing_date")
    assert rx_q.count() == rx_report["bad_dispensing_date"]
    assert rx_q.filter(parse_timestamp("dispensing_date").isNotNull()).count() == 0


def test_linkage_study_reads_each_table_for_what_needs_it(spark, scratch_dir, monkeypatch, reads):
    """Made-up tables: cases without a usable id or month, and patients whose dispensings lack a date, a code or both."""
    out, folder, placeholder = os.path.join(scratch_dir, "out_linkage"), f"{scratch_dir}/linkage", "MB-" + "0" * 64
    visits = [(p, m, "T424X2A") for p, m in (("A", "202103"), ("A", "202103"), ("B", "202103"), ("C", None), ("D", "202103"),
                                             (None, "202103"), (placeholder, "202103"))] + [("E", "202103", "F32")]
    rx = [("A", "2021/03/01 00:00:00", "N05BA12"), ("B", None, None), ("C", "junk", ""), ("E", "2021/03/01 00:00:00", "N05BA12"),
          (None, "2021/03/01 00:00:00", "N05BA12"), (placeholder, "2021/03/01 00:00:00", "N05BA12")]
    table = spark.createDataFrame(visits, "patient_id string, year_month string, diagnosis_code_primary string")
    table.write.parquet(f"{folder}/ed_visits.parquet")
    texts = ["sex", "prescription_date", "drug_name", "prescriber_type_code", "prescriber_type_desc", "ddd", "extract_file"]
    table = spark.createDataFrame(rx, "patient_id string, dispensing_date string, atc_code string")
    table = table.withColumns({**{c: F.lit(None).cast("string") for c in texts}, "age_years": F.lit(50)})
    table.write.parquet(f"{folder}/dispensings.parquet")
    written, write = [], st.write_table
    monkeypatch.setattr(st, "write_table", lambda df, path: written.append(df) or write(df, path))
    result = st.linkage_study(spark, folder, out)
    metrics = {r["metric"]: r["value"] for r in result.collect()}
    assert [metrics[m] for m in ("n_cases", "n_linked", "n_case_patients", "n_with_rx", "n_without_rx")] == [7, 2, 4, 3, 1]
    assert sum(reads(df, "/ed_visits.parquet") for df in [*written, result]) == 1
    assert reads(result, "/processed/dispensings/") == 0


def test_study_outputs_are_written(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "out_studies")
    st.trend_study(spark, sf001, out).count()
    st.stratified_study(spark, sf001, out).count()
    st.linkage_study(spark, sf001, out).count()
    st.poisoning_trends(spark, sf001, out).count()
    expected = {
        "trend_study": ["matrix_poisoning_all", "matrix_poisoning_admitted", "matrix_mental_health_all",
                        "summary_poisoning_all", "summary_poisoning_admitted", "summary_mental_health_all"],
        "stratified_study": ["trends_sex", "trends_age_group", "trends_residence_type", "trends_facility_id",
                             "facility_heterogeneity", "fastest_growing"],
        "linkage_study": ["case_linkage", "annual_ddd_summary", "user_types", "user_type_distribution"],
        "poisoning_trends": ["matrix_all", "matrix_admitted"],
    }
    for study, tables in expected.items():
        base = last_run(spark, sf001, study, out)
        for t in tables:
            assert os.path.exists(f"{base}/{t}/_SUCCESS"), f"{study}/{t}"
