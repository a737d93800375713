"""Test column functions on hand-picked values. All company names are fictional."""

import pytest
from pyspark.sql import functions as F

from skillpanel.functions import codes, periods, text
from skillpanel.functions.employers import normalize_employer
from skillpanel.functions.wages import is_valid_wage, wage_midpoint

TEXT_CASES = {
    text.known_text: {
        "na": None,
        "-999.0": None,
        "": None,
        "Na": "Na",
        " na": " na",
        None: None,
    },
    text.clean_name: {
        "a\tb\r\n": "ab",
        "a\v\fb": "ab",
        " a\x85\xa0b ": " a\x85\xa0b ",
        "\t": "",
        "n\ta": "na",
        "NULL": None,
    },
    text.parse_number: {
        "-12.5": -12.5,
        "7": 7.0,
        "1e3": None,
        ".5": None,
        "7\n": None,
        "*": None,
    },
    text.parse_digits: {
        "007": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "-1": None,
        "1.0": None,
    },
    codes.industry_code: {
        "511": 511,
        "511.0": 511,
        "511.00": None,
        "51x": None,
        " 511": None,
    },
    codes.industry_sector: {"511.0": 51, "0311": 31, "5": 5, "31-33": None},
    codes.county_code: {
        "1001": "01001",
        "01001": "01001",
        "101": "101",
        "1001.0": "1001.0",
    },
    codes.occupation_type: {
        "11-1021": "is_top_manager",
        "13-1011": "is_professional",
        "31-1011": "is_professional",
        "33-1011": "is_middle_manager",
        "54-1021": "is_middle_manager",
        "12-1011": "other",
        "32-1011": "other",
        "41-2031": "other",
        "411011": "other",
        "55-1011": "other",
        " 11-1021": "other",
        "XX-XXXX": "other",
        None: None,
    },
    normalize_employer: {
        "Acme, Inc.": "acme",
        " ACME L.L.C. ": "acme",
        "Acme Co. Ltd": "acme",
        "Acme,p.c": "acme",
        "Acme I\tnc": "acme",
        "Acme LCD": "acme lcd",
        "Acme PC": "acme pc",
        "Acme c.o.r.p": "acme c.o.r.p",
        "Acme Co.Ltd": "acme co.ltd",
        "Acme Co Foods": "acme co foods",
        "Acme Inc\x85": "acme inc\x85",
        "Taco": "taco",
        "Inc.": "inc.",
        ", Inc.": "",
        "MÜHLE" + " co" * 5_000: "mühle",
        "a" + " " * 20_000 + "b": "a" + " " * 20_000 + "b",
    },
    periods.month_in_path: {
        "f/2015-13/x_2016-02_2017-03.zip": 201602,
        "f/layout.zip": None,
    },
    periods.release_year: {"r/wages18nat.zip": 2018, "r/wages18nat.zip.sum": None},
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_column_function(spark, function):
    cases = TEXT_CASES[function]
    input_df = spark.createDataFrame([(value,) for value in cases], "value string")
    assert dict(input_df.select("value", function(F.col("value"))).collect()) == cases


def test_truncate_soc_to_each_level(spark):
    levels = [codes.truncate_soc(F.lit("15-1132.00"), depth) for depth in (6, 4, 2)]
    assert tuple(spark.range(1).select(*levels).first()) == ("151132.00", "1511", "15")


def test_month_index_is_consecutive_across_years(spark):
    next_month = periods.from_month_index(periods.to_month_index(F.lit(200912)) + 1)
    row = spark.range(1).select(next_month, periods.format_month(next_month)).first()
    assert tuple(row) == (201001, "2010-01")


def test_lower_array_preserves_length_and_order(spark):
    lowercased = text.lower_array(F.lit(["É", "b", "B"]))
    assert spark.range(1).select(lowercased).first()[0] == ["é", "b", "b"]


@pytest.mark.parametrize(
    ("pay", "expected"),
    [
        ((80_000, 100_000, 40, 50), (90_000, 45, True)),
        ((60_000, -999, -999, None), (60_000, None, True)),
        ((float("nan"), 50_000, 0, 0), (50_000, 0, False)),
        ((0, 0, 10, 10), (0, 10, False)),
        ((None, -999, 10, None), (None, 10, None)),
    ],
)
def test_wage_midpoint_and_validity(spark, pay, expected):
    bounds = [F.lit(value).cast("double") for value in pay]
    annual = wage_midpoint(*bounds[:2])
    hourly = wage_midpoint(*bounds[2:])
    row = spark.range(1).select(annual, hourly, is_valid_wage(annual, hourly)).first()
    assert tuple(row) == expected
