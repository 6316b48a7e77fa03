"""The regex-based landing agrees with a character-by-character reading of the rules."""

import os
from collections import Counter

import duckdb
import pytest

import landing_rules as ref
import oracle
from starmart.schema import STAGING_COLUMNS, TEXT_SCHEMA
from starmart.sources import landing
from starmart.sources.tables import read_order_line_text


def _expected(records):
    landed, per_file = [], {}
    for file_name, line_no, line in records:
        kind, row = ref.classify(line_no, line)
        counts = per_file.setdefault(file_name, [0, 0, 0, 0])
        if kind == "data":
            counts[0] += 1
            if row is None:
                counts[2] += 1
            else:
                counts[1] += 1
                landed.append(row + (file_name, line_no))
        elif kind == "blank":
            counts[3] += 1
    return landed, [(f, *c) for f, c in per_file.items()]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_landing_matches_plain_python_parser(spark, which):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{which}"
    records = duckdb.connect().execute(
        f"SELECT file_name, line_no, line FROM '{data_dir}/order_line_text.parquet'"
    ).fetchall()
    landed, per_file = _expected(records)
    text = read_order_line_text(spark, data_dir)
    assert not oracle.diff(landing.land_order_lines(text).collect(), landed)
    assert not oracle.diff(landing.landing_rejects_by_file(text).collect(), per_file)


HEADER = ",".join(STAGING_COLUMNS)
GOOD = '7,SO-1,2020-01-02,,Air,C1,"Doe, ""Jo""",Consumer,US,Austin,Texas,"",Central,P1,Furniture,Chairs,Seat,10.50,2,0.1000,-1.25'

# Made-up lines for the test, each exercising one landing rule.
CASES = [
    (1, "﻿" + HEADER, "header"),
    (2, GOOD, "ok"),
    (3, GOOD + "\r", "ok"),
    (4, "", "blank"),
    (5, "\r", "blank"),
    (6, GOOD.replace("10.50", "10.505"), "bad"),
    (7, GOOD.replace("10.50", "1,050.00"), "bad"),
    (8, GOOD.replace("10.50", "$10.50"), "bad"),
    (9, GOOD.replace("2020-01-02", "2020-02-30"), "bad"),
    (10, GOOD.replace("2020-01-02", "02/01/2020"), "bad"),
    (11, GOOD.replace('"Doe, ""Jo"""', '"Doe, Jo'), "bad"),
    (12, GOOD.replace('"Doe, ""Jo"""', '"Doe"x'), "bad"),
    (13, GOOD + ",extra", "bad"),
    (14, GOOD.rsplit(",", 1)[0], "bad"),
    (15, GOOD.replace("7,SO-1", "x7,SO-1"), "bad"),
    (16, GOOD.replace(",2,0.1000", ",99999999999,0.1000"), "bad"),
    (17, GOOD + "\r\r", "bad"),
]


def test_made_up_lines(spark):
    rows = [(i, "landing/test.csv", n, line) for i, (n, line, _) in enumerate(CASES)]
    text = spark.createDataFrame(rows, TEXT_SCHEMA)
    parsed = {r["line_no"]: r for r in landing.parse_records(text).collect()}
    for line_no, line, expect in CASES:
        r = parsed[line_no]
        if expect in ("header", "blank"):
            assert r["kind"] == expect, line_no
        else:
            assert r["valid"] == (expect == "ok"), (line_no, line)
            assert ref.classify(line_no, line)[1] is not None or expect == "bad"
    good = parsed[2]
    assert good["customer_name"] == 'Doe, "Jo"'
    assert good["ship_date"] is None and good["postal_code"] == ""
    assert str(good["sales"]) == "10.50" and str(good["profit"]) == "-1.25"
    counts = Counter(r["kind"] for r in parsed.values())
    assert counts == {"header": 1, "blank": 2, "data": len(CASES) - 3}
