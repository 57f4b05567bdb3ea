from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardwarden.functions import clock, text
from cardwarden.sources.inbox import parse_business_date
from tests.support.compare import collect_rows


def evaluate(spark, column_fn, inputs):
    input_df = spark.range(1).select(F.explode(F.lit(list(inputs))).alias("value"))
    return dict(
        collect_rows(
            input_df.select("value", column_fn(F.col("value")).alias("result"))
        )
    )


def test_parse_amount_accepts_comma_or_dot_and_rejects_malformed_values(spark):
    valid = {
        "1046,40": "1046.40",
        "12.5": "12.50",
        "7": "7",
        "-0,01": "-0.01",
        "9" * 16 + ",99": "9" * 16 + ".99",
    }
    invalid = [
        "",
        "1,234",
        "12,3,4",
        " 5",
        "5 ",
        "5\n",
        "+5",
        "1e3",
        ",5",
        "5,",
        "1" * 17,
        "٣",
    ]
    expected = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, text.parse_amount, expected) == expected


def test_parse_timestamp_requires_valid_value_in_exact_format(spark):
    invalid = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-1-1 10:00:00",
        "2024-01-01",
    ]
    invalid += [
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00.5",
        "2024-01-01 10:00:00 ",
        "0000-01-01 00:00:00",
    ]
    expected = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)} | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, text.parse_timestamp, expected) == expected


def test_parse_date_token(spark):
    expected = {"29022024": date(2024, 2, 29)} | dict.fromkeys(
        ["30022024", "00012024", "01132024", "01010000", ""]
    )
    assert evaluate(spark, text.parse_date_token, expected) == expected


@pytest.mark.parametrize(
    "token", ["31022021", "1032024", "2024-03-01", "٠١٠٣٢٠٢٤", "01032024\n"]
)
def test_parse_business_date_rejects_invalid_token(token):
    with pytest.raises(ValueError):
        parse_business_date(token)


def test_parse_serial_date_drops_time_of_day(spark):
    expected = {
        "45351": date(2024, 2, 29),
        "45351.99": date(2024, 2, 29),
        "4.5351E4": date(2024, 2, 29),
    }
    expected |= dict.fromkeys(["1e300", "NaN", "x"])
    assert evaluate(spark, text.parse_serial_date, expected) == expected


def test_split_fields_preserves_field_count_and_content(spark):
    expected = {
        "a;;b;": ["a", "", "b", ""],
        ' a ;"b;c";"say ""hi""";""': [" a ", "b;c", 'say "hi"', ""],
        '5" nail;"open;x': ['5" nail', '"open', "x"],
        '"' + '""' * 50_000 + '";z': ['"' * 50_000, "z"],
    }
    assert (
        evaluate(
            spark,
            lambda line: F.transform(text.split_fields(line, ";"), text.unquote),
            expected,
        )
        == expected
    )


def test_format_full_name_keeps_separators_for_null_parts(spark):
    names_df = spark.sql(
        "SELECT * FROM VALUES ('A', 'B', NULL), (NULL, NULL, NULL), ('A ', NULL, 'C') AS t(a, b, c)"
    )
    assert collect_rows(names_df.select(text.format_full_name("a", "b", "c"))) == [
        ("A B ",),
        ("  ",),
        ("A   C",),
    ]


def test_hour_start_ignores_session_time_zone(spark):
    expected = {
        "2024-03-10 02:59:59.999999": "2024-03-10 02:00:00",
        "2024-11-03 01:30:00": "2024-11-03 01:00:00",
        "1969-12-31 23:10:00": "1969-12-31 23:00:00",
        "2999-12-31 23:59:59": "2999-12-31 23:00:00",
    }
    actual = evaluate(
        spark,
        lambda value: clock.format_timestamp(
            clock.hour_start(value.cast("timestamp_ntz"))
        ),
        expected,
    )
    assert actual == expected
