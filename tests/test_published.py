"""Published tables: whole versions, reruns, stopped runs, deliveries, pruning; and the study that starts from CSV files."""

import os

import pytest

from toxsurv.plans import queries as q
from toxsurv.plans import studies as st
from toxsurv.sources.extracts import DISPENSING_HEADERS, VISIT_HEADERS
from toxsurv.sources.published import publish, published
from toxsurv.sources.staging import write_partitioned
from toxsurv.sources.tables import read_visits

ROWS = "year int, n long, name string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_readers_follow_the_last_whole_version(spark, scratch_dir):
    table = f"{scratch_dir}/published/plain"
    with pytest.raises(FileNotFoundError):
        published(spark, table)
    first = publish(spark.createDataFrame([(2020, 1, "a"), (None, 2, "b")], ROWS), table, ["year"])
    held = published(spark, table)
    second = publish(spark.createDataFrame([(2021, 3, "c")], ROWS), table, ["year"])
    # A run that stops after writing its rows, before its record.
    write_partitioned(spark.createDataFrame([(2022, 9, "x")], ROWS), f"{table}/data/_run=stopped", ["year"])
    assert _rows(published(spark, table)) == _rows(second) == [(2021, 3, "c")]
    assert _rows(first) == _rows(held) == [(2020, 1, "a"), (None, 2, "b")]
    publish(second.limit(0), table, ["year"])
    assert published(spark, table).schema == first.schema and published(spark, table).count() == 0


def test_deliveries_replace_only_themselves(spark, scratch_dir):
    table = f"{scratch_dir}/published/deliveries"
    publish(spark.createDataFrame([(2020, 1, "a")], ROWS), table, ["year"], "one.csv")
    publish(spark.createDataFrame([(2020, 2, "b"), (2021, 2, "b")], ROWS), table, ["year"], "two.csv")
    both = publish(spark.createDataFrame([(2020, 5, "A")], ROWS), table, ["year"], "one.csv")
    assert _rows(both) == [(2020, 2, "b"), (2020, 5, "A"), (2021, 2, "b")]
    with pytest.raises(ValueError, match="columns"):
        publish(both.select("year", "n"), table, ["year"], "two.csv")
    plan = published(spark, table).where("year = 2021")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and len(published(spark, table).where("year = 2021").inputFiles()) >= 1


def _csv(path, headers, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    names = {column: header for header, column in headers.items()}
    columns = list(rows[0])
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(",".join(names[c] for c in columns) + "\n")
        for row in rows:
            file.write(",".join('"' + row[c].replace('"', '""') + '"' if row[c] else "" for c in columns) + "\n")


def test_study_from_csv_extracts(spark, scratch_dir, monkeypatch, reads):
    """Made-up extracts: other column orders per file, quoted line breaks, a missing DDD column, late and undated rows."""
    folder = f"{scratch_dir}/extracts"
    visit = {"patient_id": "P1", "year_month": "202103", "diagnosis_code_primary": "T42.4X2A", "disposition_code": "2",
             "diagnosis_desc_primary": 'said "help",\nthen slept', "sex_registry": "F", "residence": "Milano"}
    _csv(f"{folder}/ed.csv", VISIT_HEADERS, [visit, {**visit, "patient_id": "_"}, {**visit, "year_month": "_", "diagnosis_code_primary": "F32"}])
    rx = {"patient_id": "P1", "dispensing_date": "2021/03/01 00:00:00", "atc_code": "N05BA12", "ddd": "2,5", "drug_name": "x, y"}
    _csv(f"{folder}/pharma_2021.csv", DISPENSING_HEADERS, [rx, {**rx, "dispensing_date": "2020/1/5 00:00:00", "ddd": ""}])
    _csv(f"{folder}/pharma_2022.csv", DISPENSING_HEADERS, [{c: rx[c] for c in ("atc_code", "dispensing_date", "patient_id")} | {"dispensing_date": "_"}])
    files, out = [f"{folder}/pharma_2021.csv", f"{folder}/pharma_2022.csv"], f"{folder}/study"
    visit_reads = []
    monkeypatch.setattr(st, "publish", lambda df, *to: visit_reads.append(reads(df, "/study/ed_visits/")) or publish(df, *to))
    for _ in range(2):  # a rerun changes nothing
        rows = st.extracts_to_study(spark, [f"{folder}/ed.csv"], files, out).collect()
        assert sorted(map(tuple, rows), key=str) == [(2020, 0, 0, 0, 1, 1, 0.0), (2021, 2, 2, 1, 1, 1, 2.5), (None, 1, 0, 0, 1, 1, 0.0)]
    assert sum(visit_reads) == 2 * 2  # for the cases and the groups, in each run
    visits = published(spark, f"{out}/ed_visits")
    assert visits.where("patient_id is null").count() == 1
    assert {r[0] for r in visits.select("diagnosis_desc_primary").collect()} == {visit["diagnosis_desc_primary"]}
    assert {r[0] for r in published(spark, f"{out}/dispensings").select("extract_file").collect()} == {"pharma_2021.csv", "pharma_2022.csv"}
    strata = published(spark, f"{out}/stratified_trends").where("dimension = 'residence_type'").collect()
    assert [(r["stratum"], r["total_cases"]) for r in strata] == [("Unknown", 2)]
    assert published(spark, f"{out}/poisoning_trends").count() and published(spark, f"{out}/mental_health_trends").count() == 0


def test_strata_without_a_lookup(spark, sf001, scratch_dir):
    folder = f"{scratch_dir}/no_lookup"
    read_visits(spark, sf001).limit(500).write.parquet(f"{folder}/ed_visits.parquet")
    rows = q.stratified_trends(spark, folder).where("dimension = 'residence_type'").collect()
    assert [r["stratum"] for r in rows] == ["Unknown"]
