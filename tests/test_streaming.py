"""Streams: files read one by one, late rows, and restarts without loss or double counting."""

import os

from pyspark.sql import functions as F

from toxsurv.operators import dispensings as dp
from toxsurv.operators import utilisation as ut
from toxsurv.operators import trends as tr
from toxsurv.operators import visits as vs
from toxsurv.streaming.facility_alerts import facility_alerts_now, run_facility_alerts, start_facility_alerts
from toxsurv.streaming.monthly_counts import monthly_counts, run_monthly_counts, start_monthly_counts

SCHEMA = "patient_id string, dispensing_date string, prescription_date string, atc_code string, extract_file string"
PLACEHOLDER = "MB-" + "0" * 64


def _land(spark, folder, name, rows, files=1):
    spark.createDataFrame(rows, SCHEMA).repartition(files).write.mode("overwrite").parquet(os.path.join(folder, name))


def _batch(spark, rows):
    return ut.monthly_prescription_counts(dp.enrich_dispensings(spark.createDataFrame(rows, SCHEMA)))


def _rows(df):
    rows = [tuple(r) for r in df.select("year_month", "drug_class", "n_prescriptions", "n_patients").collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_stream_restart_and_late_rows(spark, scratch_dir):
    base = os.path.join(scratch_dir, "stream")
    landing = os.path.join(base, "landing")
    # Made-up dispensings: a 2021 file, then a 2022 file holding a late December 2021 row and repeats.
    f2021 = [("A", "2021/12/01 00:00:00", None, "N05BA12", "pharma_2021.csv"),
             ("B", "2021/12/05 00:00:00", None, "N05BA12", "pharma_2021.csv"),
             (PLACEHOLDER, "2021/11/05 00:00:00", None, "N05BA12", "pharma_2021.csv"),
             (None, "junk", None, None, "pharma_2021.csv")]
    f2022 = [("A", "2021/12/20 00:00:00", None, "N05BA12", "pharma_2022.csv"),
             ("C", "2022/01/02 00:00:00", None, "N06AB06", "pharma_2022.csv"),
             ("C", "2022/01/02 00:00:00", None, "N06AB06", "pharma_2022.csv")]
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, "000_pharma_2021", f2021)
    first = run_monthly_counts(spark, landing, f"{base}/out", schema)
    assert _rows(first) == _rows(_batch(spark, f2021))
    _land(spark, landing, "001_pharma_2022", f2022, files=3)
    second = run_monthly_counts(spark, landing, f"{base}/out", schema)
    assert _rows(second) == _rows(_batch(spark, f2021 + f2022))
    december = second.filter((F.col("year_month") == "202112") & (F.col("drug_class") == "benzodiazepine")).collect()
    assert (december[0]["n_prescriptions"], december[0]["n_patients"]) == (3, 2)
    again = run_monthly_counts(spark, landing, f"{base}/out", schema)
    assert _rows(again) == _rows(second) == _rows(monthly_counts(spark, f"{base}/out"))


def test_extract_in_many_files_is_counted_once(spark, scratch_dir):
    base = os.path.join(scratch_dir, "stream-parts")
    # Made-up dispensings: the same patient in every file of one extract.
    rows = [("A", "2021/12/01 00:00:00", None, "N05BA12", "pharma_2021.csv")] * 6
    _land(spark, f"{base}/landing", "pharma_2021", rows, files=6)
    stream = start_monthly_counts(spark, f"{base}/landing", f"{base}/out", spark.createDataFrame([], SCHEMA).schema)
    stream.awaitTermination()
    assert [(p.batchId, p.numInputRows) for p in stream.recentProgress if p.numInputRows] == [(0, 6)]  # each row read once
    assert _rows(monthly_counts(spark, f"{base}/out")) == [("202112", "benzodiazepine", 6, 1)]


def test_stream_without_files_gives_no_counts(spark, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    landing = os.path.join(scratch_dir, "stream-empty", "landing")
    os.makedirs(landing)
    assert run_monthly_counts(spark, landing, f"{scratch_dir}/stream-empty/out", schema).count() == 0
    _land(spark, landing, "000_pharma_2021", [])  # a file without rows
    assert run_monthly_counts(spark, landing, f"{scratch_dir}/stream-empty/out", schema).count() == 0


VISITS = "facility_id string, year_month string, diagnosis_code_primary string, diagnosis_code_secondary string, disposition_code string"


def _visits(facility, month, n, code="T424X2A"):
    return [(facility, month, code, None, "1")] * n


def _sorted(df):
    return sorted(tuple(row) for row in df.collect())


def test_alert_stream_follows_late_visits_and_restarts(spark, scratch_dir):
    # Made-up visits: a facility with two cases a month and a jump in the thirteenth month.
    months = [f"2021{m:02d}" for m in range(1, 13)]
    deliveries = [[row for m in months for row in _visits("H1", m, 2)] + _visits("H1", "202201", 4),
                  _visits("H1", "202103", 30) + _visits("H2", "202202", 1) + _visits("H1", "202202", 3, "Z000"),  # a late month
                  _visits("H2", "202012", 1) + _visits(None, "202101", 2) + _visits("H1", "junk", 2)]  # widens the range
    base = os.path.join(scratch_dir, "alerts")
    schema = spark.createDataFrame([], VISITS).schema
    so_far, alerts = [], []
    for delivery in deliveries:
        so_far += delivery
        spark.createDataFrame(delivery, VISITS).repartition(2).write.mode("append").parquet(f"{base}/visits")
        now = run_facility_alerts(spark, f"{base}/visits", f"{base}/out", schema)
        assert _sorted(now.na.fill(-1.0)) == _sorted(tr.facility_alerts(vs.enrich_visits(spark.createDataFrame(so_far, VISITS))).na.fill(-1.0))
        alerts.append({(r.facility_id, r.year_month) for r in now.filter("is_alert").collect()})
    assert alerts[0] == {("H1", "202201")} and ("H1", "202201") not in alerts[1]
    assert now.filter("facility_id = 'H2'").count() == 15


def test_alert_deliveries_follow_the_volume_not_the_files(spark, scratch_dir):
    base = os.path.join(scratch_dir, "alert-files")
    rows = _visits("H1", "202101", 6) + _visits("H2", "202103", 6)  # made-up visits
    visits = spark.createDataFrame(rows, VISITS)
    visits.repartition(6).write.parquet(f"{base}/visits")
    together = start_facility_alerts(spark, f"{base}/visits", f"{base}/together", visits.schema)
    together.awaitTermination()
    assert [p.numInputRows for p in together.recentProgress if p.numInputRows] == [12]
    apart = start_facility_alerts(spark, f"{base}/visits", f"{base}/apart", visits.schema, delivery_bytes=1)
    apart.awaitTermination()
    assert len([p for p in apart.recentProgress if p.numInputRows]) == 6
    expected = _sorted(tr.facility_alerts(vs.enrich_visits(visits)).na.fill(-1.0))
    for out in ("together", "apart"):
        assert _sorted(facility_alerts_now(spark, f"{base}/{out}").na.fill(-1.0)) == expected
