"""Raw CSV line parsing: typing, quarantine reasons and type inference."""

from __future__ import annotations

import math
import os

import pytest

from conftest import duck_query
from tabclass.plans import csv_loads
from tabclass.plans.specs import PASSENGER_CSV_COLUMNS, RETENTION_CSV_COLUMNS
from tabclass.sources import csv_lines

HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"

# Lines made up for the test, dirt included: a byte order mark, carriage
# returns, a repeated header, an empty line, a note, a truncated line, NA,
# NaN, a decimal comma and quoted names with commas and doubled quotes.
LINES = [
    ("f1.csv", 1, "\ufeff" + HEADER + "\r"),
    ("f1.csv", 2, '1,0,3,"Doe, Mr. John",male,22,1,0,A/5 21171,7.25,,S\r'),
    ("f1.csv", 3, '2,1,1,"Roe, Mrs. Ann ""Annie"" (Ann Smith)",female,NA,1,0,PC 17599,71.2833,C85,C'),
    ("f1.csv", 4, HEADER),
    ("f1.csv", 5, ""),
    ("f1.csv", 6, "-- extract interrupted; rows follow --"),
    ("f1.csv", 7, '3,1,K,"Poe, Miss. Laina",female,26,0,0,STON/O2. 3101282,7.925,,S'),
    ("f1.csv", 8, '4,1,1,"Moe, Mrs. Lily",female,35,1,0,113803,"53,1",C123,S'),
    ("f1.csv", 9, '5,0,3,"Allen, Mr. Will'),
    ("f2.csv", 1, HEADER),
    ("f2.csv", 2, "6,0,3,Plain Name,male,NaN,0,0,330877,8.4583,,Q"),
    ("f2.csv", 3, "99999999999,0,3,Big Id,male,1e1,0,0,1,-0.5,,"),
    ("f2.csv", 4, "7,0,3,Too,Many,male,1,0,0,1,2,,S"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_typed_rows_and_rejects(lines):
    typed, rejects = csv_lines.parse_lines(lines, PASSENGER_CSV_COLUMNS)
    got = {(r.file_name, r.line_no): r for r in typed.collect()}
    assert set(got) == {("f1.csv", 2), ("f1.csv", 3), ("f2.csv", 2), ("f2.csv", 3)}
    assert got[("f1.csv", 2)].Name == "Doe, Mr. John" and got[("f1.csv", 2)].Cabin is None
    assert got[("f1.csv", 2)].Embarked == "S"
    assert got[("f1.csv", 3)].Name == 'Roe, Mrs. Ann "Annie" (Ann Smith)'
    assert got[("f1.csv", 3)].Age is None
    assert math.isnan(got[("f2.csv", 2)].Age)
    assert got[("f2.csv", 3)].PassengerId == 99999999999 and got[("f2.csv", 3)].Age == 10.0
    assert got[("f2.csv", 3)].Embarked is None
    bad = {(r.file_name, r.line_no): (r.reason, r.bad_column) for r in rejects.collect()}
    assert bad == {
        ("f1.csv", 6): ("field_count", None),
        ("f1.csv", 7): ("bad_value", "Pclass"),
        ("f1.csv", 8): ("bad_value", "Fare"),
        ("f1.csv", 9): ("field_count", None),
        ("f2.csv", 4): ("field_count", None),
    }


def test_every_line_is_accepted_dropped_or_rejected(lines):
    classified = csv_lines.classify_lines(lines, PASSENGER_CSV_COLUMNS)
    counts = {r.status: r["count"] for r in classified.groupBy("status").count().collect()}
    assert counts == {"accepted": 4, "rejected": 5, "dropped": 4}


def test_type_inference(spark, lines):
    names = [n for n, _ in PASSENGER_CSV_COLUMNS]
    types = {r.column: (r.type, r.n_empty) for r in csv_lines.infer_types(lines, names).collect()}
    assert types["PassengerId"][0] == "bigint"
    assert types["Pclass"][0] == "string"   # one K
    assert types["Age"][0] == "string"      # one NA is text
    assert types["Fare"][0] == "string"     # one decimal comma
    assert types["SibSp"][0] == "int"
    assert types["Survived"][0] == "int"
    assert types["Cabin"] == ("string", 4)
    assert types["Embarked"] == ("string", 1)


def test_int_overflow_is_a_bad_value(spark):
    rows = [("f", 1, HEADER), ("f", 2, "1,0,3000000000,N,male,1,0,0,T,1,,S")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    _, rejects = csv_lines.parse_lines(df, PASSENGER_CSV_COLUMNS)
    assert [(r.reason, r.bad_column) for r in rejects.collect()] == [("bad_value", "Pclass")]


def test_load_writes_both_tables_and_reruns_replace(spark, sf001):
    first = csv_loads.passenger_csv_load(spark, sf001).count()
    second = csv_loads.passenger_csv_load(spark, sf001).count()
    assert first == second
    raw = duck_query(sf001, "SELECT count(*) FROM passenger_csv")[0][0]
    rejects = csv_loads.passenger_csv_rejects(spark, sf001).count()
    dropped = csv_lines.classify_lines(
        spark.read.parquet(os.path.join(sf001, "passenger_csv.parquet")),
        PASSENGER_CSV_COLUMNS).filter("status = 'dropped'").count()
    assert first + rejects + dropped == raw


def _python_parse(lines, columns):
    """Brute-force reading of the same lines with Python's csv module."""
    import csv
    import re

    header = ",".join(n for n, _ in columns)
    int_re = re.compile(r"^-?[0-9]+$")
    dbl_re = re.compile(r"^(?:-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN)$")
    accepted, rejected = {}, {}
    for file_name, line_no, line in lines:
        text = line[1:] if line.startswith("\ufeff") else line
        text = text[:-1] if text.endswith("\r") else text
        if line_no == 1 or text == header or text == "":
            continue
        try:
            fields = next(csv.reader([text], strict=True))
        except csv.Error:
            rejected[(file_name, line_no)] = ("field_count", None)
            continue
        if len(fields) != len(columns):
            rejected[(file_name, line_no)] = ("field_count", None)
            continue
        values, bad = [], None
        for v, (name, dtype) in zip(fields, columns):
            if v in ("", "NA"):
                values.append(None)
                continue
            if dtype in ("int", "bigint"):
                limit = 2 ** 31 if dtype == "int" else 2 ** 63
                if not int_re.match(v) or not -limit <= int(v) < limit:
                    bad = bad or name
                    continue
                values.append(int(v))
            elif dtype == "double":
                if not dbl_re.match(v):
                    bad = bad or name
                    continue
                values.append(float(v))
            else:
                values.append(v)
        if bad:
            rejected[(file_name, line_no)] = ("bad_value", bad)
        else:
            accepted[(file_name, line_no)] = values
    return accepted, rejected


@pytest.mark.parametrize("table,columns", [
    ("retention_csv", RETENTION_CSV_COLUMNS),
    ("passenger_csv", PASSENGER_CSV_COLUMNS),
])
def test_parse_matches_python_csv_reader(spark, sf001, table, columns):
    raw = spark.read.parquet(os.path.join(sf001, f"{table}.parquet"))
    lines = [(r.file_name, r.line_no, r.line) for r in raw.collect()]
    accepted, rejected = _python_parse(lines, columns)
    typed, rejects = csv_lines.parse_lines(raw, columns)
    got_rejects = {(r.file_name, r.line_no): (r.reason, r.bad_column) for r in rejects.collect()}
    assert got_rejects == rejected
    got = {(r.file_name, r.line_no): list(r)[2:] for r in typed.collect()}
    assert set(got) == set(accepted)
    for key, values in accepted.items():
        for a, b in zip(got[key], values):
            if isinstance(b, float) and math.isnan(b):
                assert math.isnan(a)
            else:
                assert a == b, (key, a, b)


def test_read_csv_round_trip_with_charset_alias(spark, tmp_path, sf0001):
    from tabclass.sources.csv_files import read_csv, schema_report

    passengers = spark.read.parquet(os.path.join(sf0001, "passengers.parquet"))
    path = str(tmp_path / "passengers_csv")
    passengers.write.option("header", "true").csv(path)
    back = read_csv(spark, path, encoding="UTF8")
    assert back.count() == passengers.count()
    report = {r.column: r.type for r in schema_report(back).collect()}
    assert report["PassengerId"] in ("int", "bigint") and report["Name"] == "string"
    assert report["Age"] == "double"
    typed = read_csv(spark, path, schema=passengers.schema)
    assert typed.exceptAll(passengers).count() == 0


@pytest.mark.parametrize("ending", ["\r\r", "\u0085", " ", " ", "\n"])
def test_control_characters_after_a_number_reject_the_line(spark, ending):
    lines = spark.createDataFrame([("f", 2, f"1,2.5{ending}"), ("f", 3, f"1{ending},2.5"), ("f", 4, "1,2.5\r")],
                                  "file_name string, line_no bigint, line string")
    typed, rejects = csv_lines.parse_lines(lines, [("a", "int"), ("b", "double")])
    assert [(r.line_no, r.a, r.b) for r in typed.collect()] == [(4, 1, 2.5)]
    assert {r.line_no: r.bad_column for r in rejects.collect()} == {2: "b", 3: "a"}
    kinds = {r["column"]: r.type for r in csv_lines.infer_types(lines, ["a", "b"]).collect()}
    assert kinds == {"a": "string", "b": "string"}
