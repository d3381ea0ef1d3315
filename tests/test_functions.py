"""Tests for column expressions on hand-picked values. The malformed values are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import transform

from landfall.functions import text, values
from landfall.functions.csv_fields import field_value, split_fields
from landfall.functions.states import STATE_NAMES, state_name
from landfall.functions.temperatures import read_hundredths, rounded_mean
from tests.tables import make_dataframe

UNPARSEABLE_CASES = dict.fromkeys(
    [None, "", " ", "NULL", "NaN", "7,0", "٧", "7\n", "\t7", "7 7"]
)

PARSER_CASES = {
    "integer": (
        values.read_integer,
        {
            "7": 7,
            "+7.": 7,
            " 7.9 ": 7,
            "-7.9": -7,
            "0" * 30 + "1": 1,
            "1e3": None,
            ".5": None,
        }
        | {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), str(2**63): None},
    ),
    "decimal": (
        values.read_decimal,
        {"-3.25": -3.25, " .5": 0.5, "5.": 5.0, "1.2e+01": 12.0, "999999.5": 999999.5}
        | dict.fromkeys(
            ["1e6", "-1000000", "1e999", "Infinity", "1d", "0x1p3", ".", "1e"]
        ),
    ),
    "hundredths": (
        read_hundredths,
        {
            "1.005": 101,
            "-0.125": -13,
            "4.123000000000001": 412,
            "0.005": 1,
            "0.00499": 0,
        }
        | {
            " 1.2e+01 ": 1200,
            "1e-999999999": 0,
            "0e99": 0,
            "999999.999": 10**8,
            "1e6": None,
        },
    ),
    "day number": (
        values.read_day_number,
        {
            "20454.0": date(2016, 1, 1),
            "-94962": date(1700, 1, 1),
            "87658": date(2199, 12, 31),
        }
        | dict.fromkeys(["-94963", "87659", str(2**32)]),
    ),
    "iso date": (
        values.read_date,
        {" 2016-02-29 ": date(2016, 2, 29)}
        | dict.fromkeys(["2015-02-29", "2016-2-29", "2016-02-29 00:00"])
        | dict.fromkeys(["1699-12-31", "2200-01-01"]),
    ),
    "month first": (
        lambda column: values.read_date(column, "MMddyyyy"),
        {"07012016": date(2016, 7, 1), "20160701": None, "7012016": None, "D/S": None},
    ),
    "latitude": (
        values.read_latitude,
        {"33.73N": 33.73, " 90S ": -90.0}
        | dict.fromkeys(["90.1N", "33.N", "33", "33E", "-3N"]),
    ),
    "longitude": (
        values.read_longitude,
        {"101.37W": -101.37, "180E": 180.0, "181E": None},
    ),
    "state": (state_name, {"NY": "New York", "ny": None, "DC": None}),
}


def apply_column_function(session, column_fn, inputs) -> dict:
    # Force a shuffle to prevent constant folding, so the test exercises Spark's generated code.
    df = make_dataframe(
        session, "raw string", [(value,) for value in inputs]
    ).repartition(1)
    return dict(df.select("raw", column_fn("raw")).collect())


@pytest.mark.parametrize("reader", PARSER_CASES)
def test_parsers_with_and_without_ansi_mode(spark, strained, reader):
    parser, expected = PARSER_CASES[reader]
    expected = expected | UNPARSEABLE_CASES
    assert apply_column_function(spark, parser, expected) == expected
    assert apply_column_function(strained, parser, expected) == expected


def test_state_names_cover_fifty_states():
    assert len(set(STATE_NAMES.values())) == 50


def test_title_case_splits_words_only_on_spaces(spark):
    expected = {
        "AB-CD EF": "Ab-cd Ef",
        " ÉVRY  ": " Évry  ",
        "D'OR": "D'or",
        None: None,
    }
    assert apply_column_function(spark, text.title_case, expected) == expected


def test_name_normalization_preserves_accents(spark):
    expected = {"St. D'Évry-2 ": "stdévry2", "٧": "", "港": "港"}
    assert apply_column_function(spark, text.plain_name, expected) == expected


def test_is_missing_matches_placeholders_and_optionally_nulls(spark):
    expected = {"": True, "NULL": True, "ANNULLED": True, " nAn ": True}
    expected |= {"null": False, " ": False, "NaN\n": False, None: False}
    assert apply_column_function(spark, text.is_missing, expected) == expected
    assert apply_column_function(
        spark, lambda c: text.is_missing(c, include_nulls=True), [None]
    ) == {None: True}


def test_mean_rounds_half_away_from_zero(spark):
    cases = [(5, 2, 3), (-5, 2, -3), (4, 3, 1), (-4, 3, -1), (0, 1, 0), (None, 0, None)]
    df = make_dataframe(spark, "total bigint, n bigint, mean bigint", cases)
    assert [row[0] for row in df.select(rounded_mean("total", "n")).collect()] == [
        mean for _, _, mean in cases
    ]


def test_csv_lines_are_split_strictly(spark):
    expected = {
        "a,,b ": ["a", None, "b "],
        '"a,b","","""",': ["a,b", None, '"', None],
        "": [None],
        **dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"', '"a""']),
    }
    assert (
        apply_column_function(
            spark, lambda c: transform(split_fields(c), field_value), expected
        )
        == expected
    )
