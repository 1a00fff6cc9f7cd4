"""Truth tables for the column helpers, including nulls and malformed values."""

import datetime as dt

from pyspark.sql import functions as F

from claimforge.functions import (age_band, age_calendar, age_days365, class_code, clean_name, cpt_or_hcpcs,
                                  diagnosis_pointers, gender_code, icd10_loose, icd10_strict, npi_coded_ok,
                                  npi_standard_ok, npi_ten_digits, priority_rank, surgery_code)


def _col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def _eval(spark, values, fn, typ="string"):
    rows = _col(spark, values, typ).select(fn(F.col("v")).alias("r")).collect()
    return [r["r"] for r in rows]


def test_icd10_shapes(spark):
    vals = ["A01.1", "Z00.00", "U07.1", "a01", "A0", None, "", "A01..1", "S72.001A"]
    assert _eval(spark, vals, icd10_strict) == [True, True, False, False, False, False, False, False, True]
    assert _eval(spark, vals, icd10_loose) == [True, True, True, True, False, False, False, True, True]


def test_procedure_shapes(spark):
    vals = ["99213", "J1234", "9921", " 99213", "j1234", None, "ABCDE"]
    assert _eval(spark, vals, cpt_or_hcpcs) == [True, True, False, False, False, False, False]


def test_npi_check_digits(spark):
    # 1234567893 passes the public rule (80840 prefix); 1234567890 passes neither.
    vals = ["1234567893", "1234567890", "123456789", "12345678901", "abcdefghij", None]
    assert _eval(spark, vals, npi_ten_digits) == [True, True, False, False, False, False]
    assert _eval(spark, vals, npi_standard_ok) == [True, False, False, False, False, False]
    coded = _eval(spark, vals, npi_coded_ok)
    assert coded[2:] == [False, False, False, False]


def _coded_python(npi: str) -> bool:
    if npi is None or len(npi) != 10 or not npi.isdigit():
        return False
    total = 0
    for i, ch in enumerate(npi):
        d = int(ch)
        if i % 2 == 1:
            d *= 2
            d = d - 9 if d > 9 else d
        total += d
    return total % 10 == 0


def _luhn_python(npi: str) -> bool:
    if npi is None or len(npi) != 10 or not npi.isdigit():
        return False
    s = "80840" + npi
    total = 0
    for j, ch in enumerate(reversed(s)):
        d = int(ch)
        if j % 2 == 1:
            d *= 2
            d = d - 9 if d > 9 else d
        total += d
    return total % 10 == 0


def test_npi_rules_match_brute_force(spark):
    vals = [f"{n:010d}" for n in range(1000000000, 1000000000 + 400 * 7919, 7919)]
    assert _eval(spark, vals, npi_coded_ok) == [_coded_python(v) for v in vals]
    assert _eval(spark, vals, npi_standard_ok) == [_luhn_python(v) for v in vals]


def test_ages_and_bands(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2024, 2, 28)), (dt.date(2000, 2, 29), dt.date(2024, 2, 29)),
                                (dt.date(2030, 1, 1), dt.date(2024, 6, 1)), (None, dt.date(2024, 6, 1))], "dob date, d date")
    r = df.select(age_calendar("dob", "d").alias("a"), age_days365("dob", "d").alias("b"),
                  age_band(age_calendar("dob", "d")).alias("band")).collect()
    assert [x["a"] for x in r] == [23, 24, -6, None]
    assert [x["b"] for x in r] == [24, 24, -6, None]
    assert [x["band"] for x in r] == ["18-29", "18-29", "0-17", None]


def test_names_gender_class(spark):
    # Names below are made up for the test.
    df = spark.createDataFrame([("  ann ", None, "Lee"), ("Bo", "  ", "  Wu  "), (None, None, None)], "f string, m string, l string")
    assert [r[0] for r in df.select(clean_name("f", "m", "l")).collect()] == ["ann Lee", "Bo Wu", ""]
    assert _eval(spark, ["m", " F ", "x", None, "U"], gender_code) == ["M", "F", "U", "U", "U"]
    assert _eval(spark, ["A", "MV", None, "CO"], class_code) == ["A", "MV", None, "CO"]
    assert _eval(spark, ["critical", "high", "medium", "low", "urgent", None], priority_rank, ) == [3, 2, 1, 0, -1, -1]


def test_diagnosis_pointers(spark):
    vals = ["[1, 3]", "2,4", " 2", "x", "", None, "[]", "[1,x,2]", "1;2"]
    assert _eval(spark, vals, diagnosis_pointers) == [[1, 3], [2, 4], [2], [1], [1], [1], [1], [1, 2], [1]]


def test_surgery_code(spark):
    assert _eval(spark, ["10000", "69999", "70000", "09999", "1000A", None], surgery_code) == \
        [True, True, False, False, False, False]


def test_json_strings_escape_every_control_character(spark):
    import json

    from claimforge.plans.audit import _json_str
    text = "".join(map(chr, range(40))) + '"\\ é'  # made up to hold every control character
    row = spark.createDataFrame([(text,)], "t string").select(_json_str("t").alias("j")).first()
    assert row["j"] == json.dumps(text, ensure_ascii=False)
