"""Code vectors for the diagnosis, drug, date, dose, age and residence rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from toxsurv.functions.cleaning import parse_timestamp
from toxsurv.operators import dispensings as dp
from toxsurv.operators import visits as vs
from toxsurv.sources.lookup import read_area_lookup

# code, basic class, basic intent, detailed class, mental-health class
DIAGNOSIS_VECTORS = [
    ("9694", "benzodiazepine", None, "Benzodiazepines", None),
    ("969.4", "benzodiazepine", None, "Benzodiazepines", None),
    ("T424X1A", "benzodiazepine", "Accidental (unintentional)", "Benzodiazepines", None),
    ("T424X2A", "benzodiazepine", "Intentional self-harm", "Benzodiazepines", None),
    ("T424X5A", None, None, "Benzodiazepines", None),
    ("T400X1A", "opioid", "Accidental (unintentional)", "Opioids", None),
    ("T391X1A", "other", "Accidental (unintentional)", "Analgesics (non-opioid)", None),
    ("T436X2A", "stimulant", "Intentional self-harm", "Stimulants", None),
    ("96509", "opioid", None, "Opioids", None),
    ("30750", None, None, None, "Eating disorders"),
    ("F329", None, None, None, "Depression"),
    ("F411", None, None, None, "Anxiety disorders"),
    ("F500", None, None, None, "Eating disorders"),
    ("F200", None, None, None, "Schizophrenia spectrum"),
    ("3004", None, None, None, "Depression"),
    ("311", None, None, None, "Depression"),
    ("t42.4x2a", "benzodiazepine", "Intentional self-harm", "Benzodiazepines", None),
    ("T405X1A", "opioid", "Accidental (unintentional)", "Cocaine", None),
    ("T43625A", "stimulant", None, "Stimulants", None),
    ("T435X1A", "other_psychotropic", "Accidental (unintentional)", "Antipsychotics", None),
    ("T360X1A", "other", "Accidental (unintentional)", "Other/unspecified", None),
    ("9691", "other", None, "Antidepressants", None),
    ("2964", None, None, None, "Depression"),
    ("F341", None, None, None, "Depression"),
    ("F340", None, None, None, "Other mood disorders"),
    ("F99", None, None, None, "Other mental health"),
    ("R45851", None, None, None, "Self-harm ideation"),
    ("T510X1A", None, None, None, None),
    ("J189", None, None, None, None),
    ("96", None, None, None, None),
    ("_", None, None, None, None),
    ("", None, None, None, None),
    (None, None, None, None, None),
]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(c,) for c, *_ in DIAGNOSIS_VECTORS]
    df = spark.createDataFrame(rows, "diagnosis_code_primary string")
    out = {}
    for r in vs.label_mental_health(vs.label_poisoning_detailed(vs.label_poisoning_basic(df).withColumnsRenamed(
            {"drug_class": "b", "intent": "i", "is_intoxication": "bc", "coding_system": "bs"})).withColumnsRenamed(
            {"drug_class": "d", "is_intoxication": "dc", "coding_system": "ds"})).collect():
        out[r["diagnosis_code_primary"]] = r
    return out


@pytest.mark.parametrize("code,basic,intent,detailed,mental", DIAGNOSIS_VECTORS)
def test_diagnosis_vectors(labelled, code, basic, intent, detailed, mental):
    r = labelled[code]
    assert r["b"] == basic
    assert r["bc"] is (basic is not None)
    assert r["i"] == intent
    assert r["d"] == detailed
    assert r["dc"] is (detailed is not None)
    assert r["diagnosis_class"] == mental
    assert r["is_mental_health"] is (mental is not None)


def test_coding_system_and_flags(spark):
    df = spark.createDataFrame([("T424X5A",), ("t999",), ("9694",), ("F329",), ("J189",), ("W19XXXA",)],
                               "diagnosis_code_primary string")
    rows = {r["diagnosis_code_primary"]: r for r in vs.label_intent(vs.flag_poisoning(
        vs.label_poisoning_basic(df))).collect()}
    assert rows["T424X5A"]["coding_system"] == "ICD-10" and not rows["T424X5A"]["is_intoxication"]
    assert rows["t999"]["coding_system"] == "ICD-10"
    assert rows["9694"]["coding_system"] == "ICD-9"
    assert rows["J189"]["coding_system"] is None
    assert rows["W19XXXA"]["intent"] is None
    assert rows["T424X5A"]["intent"] == "Adverse effect"
    with_adverse = {r["diagnosis_code_primary"]: r["is_poisoning"] for r in vs.flag_poisoning(
        df, include_adverse_effects=True).collect()}
    assert with_adverse["T424X5A"] is True


# code, label class, label psychotropic, enrichment class, enrichment psychotropic
ATC_VECTORS = [
    ("N05BA12", "benzodiazepine", True, "benzodiazepine", True),
    ("N05CF01", "z_drug", True, "z_drug", True),
    ("A02BC01", "other", False, "non_psychotropic", False),
    ("N02AX02", "opioid", True, "opioid", False),
    ("N07BC02", "opioid", True, "opioid", True),
    ("N05AL07", "other_psychotropic", True, "other_psychotropic", True),
    ("N05BA03", "other_psychotropic", True, "other_psychotropic", True),
    ("n05ba12", "benzodiazepine", True, "non_psychotropic", False),
    ("N05BA12 ", "benzodiazepine", True, "other_psychotropic", True),
    (None, "unknown", False, "non_psychotropic", None),
]


@pytest.mark.parametrize("code,lab,lab_psy,enr,enr_psy", ATC_VECTORS)
def test_atc_vectors(spark, code, lab, lab_psy, enr, enr_psy):
    df = spark.createDataFrame([(code, None, None)], "atc_code string, dispensing_date string, prescription_date string")
    a = dp.label_atc(df).collect()[0]
    e = dp.enrich_dispensings(df).collect()[0]
    assert (a["drug_class"], a["is_psychotropic"]) == (lab, lab_psy)
    assert (e["drug_class"], e["is_psychotropic"]) == (enr, enr_psy)


def test_atc_groups_and_prefix_classes(spark):
    codes = ["N05BA12", "N05CD08", "N05CF02", "N02AA01", "N06AB06", "N06BA04", "N05AL07", "N06DA02", "N07BB01",
             "A02BC01", "", None]
    df = spark.createDataFrame([(c,) for c in codes], "atc_code string")
    groups = {r["atc_code"]: r["group_name"] for r in dp.label_atc(df).collect()}
    assert groups["N05BA12"] == "Anxiolytics"
    assert groups["N05CD08"] == "Hypnotics and sedatives"
    assert groups["N05CF02"] == "Hypnotics and sedatives"
    assert groups["N02AA01"] == "Opioid analgesics"
    assert groups["N05AL07"] == "Antipsychotics"
    assert groups["N06DA02"] == "Anti-dementia drugs"
    assert groups["N07BB01"] == "Drugs used in addictive disorders"
    assert groups["A02BC01"] is None and groups[""] is None
    prefix = {r["atc_code"]: r["drug_class"] for r in dp.label_atc_by_prefix(df).collect()}
    assert prefix["N05AL07"] == "antipsychotic"
    assert prefix["N02AA01"] == "opioid"
    assert prefix["A02BC01"] == "other"
    assert prefix[""] is None and prefix[None] is None


DATE_VECTORS = [
    ("2021/3/7 00:00:00", dt.datetime(2021, 3, 7)),
    ("2021/03/07 14:35:09", dt.datetime(2021, 3, 7, 14, 35, 9)),
    ("2021-03-07", dt.datetime(2021, 3, 7)),
    (" 2021/03/07 ", dt.datetime(2021, 3, 7)),
    ("2021/3/7", dt.datetime(2021, 3, 7)),
    ("00/00/0000 00:00:00", None),
    ("2021/02/30 00:00:00", None),
    ("31/12/2019", None),
    ("2021/03/07 25:00:00", None),
    ("2021/03/07 24:00:00", None), ("2021/03/07 10:10:60", None), ("2021/03/07 10:60:00", None),
    ("2020/02/29 23:59:59", dt.datetime(2020, 2, 29, 23, 59, 59)), ("2021/3/7 1:2:3", dt.datetime(2021, 3, 7, 1, 2, 3)),
    ("0000/01/01", None), ("0001/01/01", dt.datetime(1, 1, 1)), ("2021-3-07", None), ("2021/003/07", None),
    ("2021/03/07 00:00", None), ("2021/03/07 00:00:00.5", None), ("\t2021/03/07\u3000", dt.datetime(2021, 3, 7)),
    ("_", None), ("NA", None), ("", None), (None, None),
]


@pytest.mark.parametrize("text,expected", DATE_VECTORS)
def test_date_parsing(spark, text, expected):
    df = spark.createDataFrame([(text, text, "1")], "dispensing_date string, prescription_date string, ddd string")
    assert dp.parse_dispensings(df).collect()[0]["dispensing_date"] == expected


DDD_VECTORS = [("28.5", 28.5), ("32,91", 32.91), (" 10 ", 10.0), ("-14.0", -14.0), ("1e9", None), ("n.d.", None),
               ("NA", None), ("", None), ("NaN", None), (None, None), ("99999999", 99999999.0)]


@pytest.mark.parametrize("text,expected", DDD_VECTORS)
def test_ddd_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "ddd string")
    assert dp.parse_dispensings(df).collect()[0]["ddd"] == expected


def test_days_to_dispense_counts_elapsed_days(spark):
    df = spark.createDataFrame([("2021/03/07 23:00:00", "2021/03/08 01:00:00", "N05BA12"),
                                ("2021/03/07", "2021/03/09", "N05BA12"), ("2021/03/09", "2021/03/07", "N05BA12")],
                               "prescription_date string, dispensing_date string, atc_code string")
    assert [r["days_to_dispense"] for r in dp.enrich_dispensings(df).collect()] == [0, 2, -2]


@pytest.mark.parametrize("age,group", [(17, "0-17"), (18, "18-34"), (74, "55-74"), (75, "75+"), (150, "75+"),
                                       (0, "0-17"), (-1, "Unknown"), (151, "Unknown"), (None, "Unknown")])
def test_age_bands(spark, age, group):
    df = spark.createDataFrame([(age,)], "age_years int")
    assert vs.add_age_group(df).collect()[0]["age_group"] == group


def test_residence_type(spark):
    # Made-up lookup rows, in the layout of the municipality lookup.
    lookup = spark.createDataFrame([
        ("Milano", "Milano", 0), ("Brescia", "Brescia", 1), ("Bormio", "No City", 2), ("Tirano", " nan ", 3),
        (" Como ", "None", 4), ("COMO", "Como", 5), ("", "X", 6), (None, "X", 7),
    ], "comune string, city_2021 string, pos int").withColumn("_table_order", F.struct("pos"))
    flags = read_area_lookup(lookup)
    assert {r[0]: r[1] for r in flags.collect()} == {
        "milano": True, "brescia": True, "bormio": False, "tirano": False, "como": True}
    visits = spark.createDataFrame([("Milano",), ("BRESCIA",), ("Bormio",), ("Sondrio",), (None,), ("  como",), ("",)],
                                   "residence string")
    out = [r["residence_type"] for r in vs.add_residence_type(visits, flags).collect()]
    assert sorted(out) == sorted(["Urban", "Urban", "Rural", "Unknown", "Unknown", "Urban", "Unknown"])


def test_month_parts_and_presentation_date(spark):
    df = spark.createDataFrame([("202306", "T424X1A"), (" 202306 ", "9694"), ("2023", "T424X1A"),
                                ("202313", "T424X1A"), ("2019-07", "T424X1A"), ("_", "T424X1A"), (None, "T424X1A")],
                               "year_month string, diagnosis_code_primary string")
    rows = vs.case_cohort(df).collect()
    assert len(rows) == 7
    dates = [r["presentation_date"] for r in rows]
    assert dates.count(dt.date(2023, 6, 15)) == 2 and dates.count(None) == 5


def test_dates_do_not_depend_on_the_session_time_zone(spark):
    """02:30 on 28 March 2021 does not exist in Rome."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
        df = spark.createDataFrame([("2021/03/28 02:30:00",), ("2021/3/7",), ("2021/02/30 00:00:00",)], "t string")
        assert [r[0] for r in df.select(parse_timestamp("t").cast("string")).collect()] == [
            "2021-03-28 02:30:00", "2021-03-07 00:00:00", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
