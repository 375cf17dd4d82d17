"""Raw CSV extracts: header renaming, missing markers, reordered columns and a file without DDD."""

import os
import time

from pyspark.sql import functions as F

from toxsurv.sources.extracts import extract_name, find_dispensing_files, read_dispensing_csvs, read_visit_csv


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_visit_csv(spark, scratch_dir):
    # Made-up rows in the hospital extract layout.
    path = os.path.join(scratch_dir, "ed_presentations.csv")
    _write(path, [
        "Codice Fiscale Assistito MICROBIO,Annomese_INGR,Eta(calcolata),Sesso (anag ass.to),Cod Diagnosi,"
        "Codice Esito,residence",
        "MB-AAA,202306,34,F,0969,2.0,Milano",
        "MB-BBB,_,34.0,DATO NON APPLICABILE,T424X2A,,NA",
    ])
    rows = {r["patient_id"]: r for r in read_visit_csv(spark, path).collect()}
    assert rows["MB-AAA"]["diagnosis_code_primary"] == "0969"
    assert rows["MB-AAA"]["disposition_code"] == "2.0"
    assert rows["MB-AAA"]["age_years"] == 34 and rows["MB-BBB"]["age_years"] == 34
    assert rows["MB-BBB"]["year_month"] is None and rows["MB-BBB"]["sex_registry"] is None
    assert rows["MB-BBB"]["residence"] is None and rows["MB-AAA"]["facility_id"] is None


def test_dispensing_csvs_bind_by_name(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "pharma")
    os.makedirs(folder, exist_ok=True)
    header = ("Codice Fiscale Assistito MICROBIO,Eta Anni,Sesso,Data Prescrizione.Data,Data Erogazione.Data,"
              "Cod Atc,Desc Atc,Cod Tipo Medico,Desc Tipo Medico,DDD")
    _write(os.path.join(folder, "pharma_2021.csv"), [header, "MB-A,55,F,2021/03/01 00:00:00,2021/03/02 00:00:00,"
                                                     "N05BA12,ALPRAZOLAM,1,GENERICI,\"28,5\""])
    # Reordered columns and no DDD column.
    _write(os.path.join(folder, "pharma_2022.csv"), [
        "Cod Atc,Codice Fiscale Assistito MICROBIO,Data Erogazione.Data,Data Prescrizione.Data,Sesso,Eta Anni",
        "N05CF01,MB-B,2022/5/6 00:00:00,2022/5/1 00:00:00,M,40"])
    _write(os.path.join(folder, "notes.csv"), ["x", "1"])
    files = find_dispensing_files([os.path.join(folder, f) for f in os.listdir(folder)])
    assert [os.path.basename(f) for f in files] == ["pharma_2021.csv", "pharma_2022.csv"]
    rows = {r["patient_id"]: r for r in read_dispensing_csvs(spark, files).collect()}
    assert rows["MB-A"]["ddd"] == "28,5" and rows["MB-A"]["extract_file"] == "pharma_2021.csv"
    assert rows["MB-B"]["atc_code"] == "N05CF01" and rows["MB-B"]["ddd"] is None
    assert rows["MB-B"]["dispensing_date"] == "2022/5/6 00:00:00" and rows["MB-B"]["age_years"] == 40


def test_lookup_columns_and_sex_fallback(spark):
    from toxsurv.sources.extracts import with_sex
    from toxsurv.sources.lookup import detect_lookup_columns
    # Made-up lookup header in the layout of the published municipality table.
    lookup = spark.createDataFrame([("Milano", "Lombardia", "Milano", "FUA_Milano")],
                                   "Comune string, Provincia string, `City (City/Greater City) 2021` string, FUA string")
    assert detect_lookup_columns(lookup) == ("Comune", "City (City/Greater City) 2021")
    visits = spark.createDataFrame([("F",)], "sex_registry string")
    assert with_sex(visits).collect()[0]["sex"] == "F"
    assert with_sex(spark.createDataFrame([(1,)], "x int")).collect()[0]["sex"] == "Unknown"


def test_quoted_text_and_odd_ages_keep_their_columns(spark, scratch_dir):
    """Made-up extract with doubled quotes, a line break in quotes and ages that are no whole numbers."""
    path = f"{scratch_dir}/quoted.csv"
    with open(path, "w") as file:
        file.write('patient_id,age_years,diagnosis_desc_primary,disposition_code\n'
                   'a,34.0,"said ""help"", then slept",2\nb,nan,"two\nlines",3\nc,1e30,plain,4\n')
    rows = {r["patient_id"]: r for r in read_visit_csv(spark, path).collect()}
    assert [(rows[k]["age_years"], rows[k]["disposition_code"]) for k in "abc"] == [(34, "2"), (None, "3"), (None, "4")]
    assert rows["a"]["diagnosis_desc_primary"] == 'said "help", then slept'
    assert rows["b"]["diagnosis_desc_primary"] == "two\nlines"


def test_extract_name_looks_at_the_end_of_the_path_only(spark):
    deep = "file:/" + "f" * 60_000  # searching this folder's name takes seconds a row
    names = {"/pharma_2024.csv": "pharma_2024.csv", "/pharma_2024.csv/part-0.csv": "pharma_2024.csv",
             "/pharma_2024.csv/part-0": "pharma_2024.csv", "/in/pharma.txt": "pharma.txt", "/a.csv/in/pharma.csv": "pharma.csv"}
    paths = spark.createDataFrame([(f"{deep}/in{end}", name) for end, name in names.items() for _ in range(8)], "path string, name string")
    start = time.monotonic()
    assert paths.filter(~extract_name(F.col("path")).eqNullSafe(F.col("name"))).count() == 0
    assert time.monotonic() - start < 10
