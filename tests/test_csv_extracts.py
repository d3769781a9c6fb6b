"""CSV extracts with declared types, on files made up for these tests."""

from __future__ import annotations

import csv
import tempfile

import pytest
from data_paths import tables

from riskline.sources import ingest
from riskline.sources.csv_extracts import MISSING_MARKERS, load_report, read_csv_extract, same_rows, with_declared_types
from riskline.sources.raw import LOAN_TABLES
from riskline.sources.schemas import declared_types

HEADER = ["Status", "MONTHS_BALANCE", "sk_id_bureau"]
TEXTS = ['say "no", or not', "two\nlines", "cr\r\nlf", " padded ", '"', "NAN", "none", "\\", "é\t#"]


def csv_file(name: str, header: list[str], rows: list[list]) -> str:
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(f"{folder}/{name}.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return folder


def test_values_survive_and_markers_become_null(spark):
    texts = [*TEXTS, "", *MISSING_MARKERS]
    folder = csv_file("bureau_balance", HEADER, [[text, -i, 2**40 + i] for i, text in enumerate(texts)] + [["C", "NA", 1]])
    loaded = read_csv_extract(spark, f"{folder}/bureau_balance.csv", "bureau_balance")
    assert dict(loaded.dtypes) == {"sk_id_bureau": "bigint", "months_balance": "int", "status": "string"}
    got = {r.sk_id_bureau: (r.months_balance, r.status) for r in loaded.collect()}
    assert got == {2**40 + i: (-i, text if i < len(TEXTS) else None) for i, text in enumerate(texts)} | {1: (None, "C")}
    report = {r[1]: r[2:] for r in load_report("x", loaded, loaded)}
    assert report["status"] == ("string", len(texts) + 1, len(MISSING_MARKERS) + 1, True)


def test_header_and_numbers_are_checked(spark):
    folder = csv_file("bureau_balance", ["STATUS", "MONTHS_BALANCE", "OTHER"], [["C", 1, 2]])
    with pytest.raises(ValueError, match="other.*sk_id_bureau"):
        read_csv_extract(spark, f"{folder}/bureau_balance.csv", "bureau_balance")
    folder = csv_file("bureau_balance", HEADER, [["C", "soon", 2]])
    with pytest.raises(Exception, match="soon"):
        read_csv_extract(spark, f"{folder}/bureau_balance.csv", "bureau_balance").collect()


def test_rows_are_compared_with_their_repeats(spark):
    make = lambda rows: spark.createDataFrame(rows, "a int, b int")
    assert same_rows(make([(1, None), (2, 2), (2, 2)]), make([(2, 2), (1, None), (2, 2)]))
    assert not same_rows(make([(1, None), (2, 2)]), make([(1, None), (2, 2), (2, 2)]))
    assert not same_rows(make([(1, None)]), make([(None, 1)]))


def test_declared_types_are_those_of_the_stored_tables(spark):
    for name in LOAN_TABLES:
        stored = spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet")
        found = {column.lower(): type_name for column, type_name in stored.dtypes}
        amounts = {c: t for c, t in declared_types(name).items() if t.startswith("decimal")}
        assert len(amounts) == (4 if name.startswith("application") else 0)
        assert found == declared_types(name) | dict.fromkeys(amounts, "double")
        assert with_declared_types(stored, name).count() == stored.count()


def test_ingest_takes_csv_files(spark):
    folder = csv_file("bureau_balance", HEADER, [["C", -1, 5], ["", -2, 5]])
    warehouse = tempfile.mkdtemp(prefix="warehouse-", dir="/tmp")
    report = {r[0]: r for r in ingest.ingest_all(spark, folder, warehouse)}
    assert report["bureau_balance"][3:] == ("loaded", 2)
    assert spark.read.parquet(f"{warehouse}/bureau_balance").filter("status is null").count() == 1
