from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, unix_micros

from bursalens.functions import calendar, text
from bursalens.functions.json_objects import parse_object, build_string_schema
from bursalens.sources.literals import literal_table
from tests.samples import at


def evaluate(spark, column_fn, values, data_type="string"):
    df = literal_table(spark, enumerate(values), f"id int, value {data_type}")
    return [
        row[0] for row in df.orderBy("id").select(column_fn(col("value"))).collect()
    ]


def test_exchange_day_rolls_over_at_exchange_midnight(spark):
    timestamps = [
        at("2024-01-01"),
        at("2023-12-31 23:59:59.999999"),
        at("1969-12-31 23:59:59.5"),
    ]
    days = evaluate(spark, calendar.exchange_day, timestamps, "timestamp")
    assert days == [date(2024, 1, 1), date(2023, 12, 31), date(1969, 12, 31)]


def test_exchange_time_to_utc_ignores_session_time_zone_dst_gap(spark):
    def to_epoch_micros(local_time):
        return unix_micros(calendar.exchange_time_to_utc(local_time))

    actual = evaluate(
        spark, to_epoch_micros, [datetime(2024, 3, 10, 2, 30)], "timestamp_ntz"
    )
    assert actual == [at("2024-03-10 02:30").timestamp() * 1_000_000]


@pytest.mark.parametrize(
    "years, expected", [(4, date(2020, 2, 29)), (5, date(2019, 2, 28))]
)
def test_years_before_handles_leap_day(years, expected):
    assert calendar.years_before(date(2024, 2, 29), years) == expected


def test_iso_date_parses_only_well_formed_valid_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-29 ",
        "2024-02-29\n",
        "0000-01-01",
        "",
        None,
    ]
    actual = evaluate(spark, calendar.iso_date, ["2024-02-29", *invalid])
    assert actual == [date(2024, 2, 29)] + [None] * len(invalid)


def test_nested_dates_are_cast_to_midnight_timestamps(spark):
    nested_df = spark.sql(
        "SELECT map('k', array(named_struct('day', DATE'2024-03-10', 'n', 1))) AS value"
    )
    widened_df = nested_df.select(
        col("value").cast(calendar.dates_to_timestamp_ntz(nested_df.schema[0].dataType))
    )
    assert widened_df.first()[0] == {"k": [(datetime(2024, 3, 10), 1)]}


def test_parse_object_accepts_only_single_valid_json_object(spark):
    valid = {
        '{"a": "x"}': "x",
        ' {"a": 7}\n': "7",
        "{}": None,
        '{"A": 1, "b": {"a": 2}}': None,
    }
    # Synthetic, deliberately invalid JSON inputs.
    invalid = [
        None,
        "",
        "null",
        "1",
        '"{}"',
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
    ]
    invalid += [
        '{"a": NaN}',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}{"a": 2}',
        '{"b": {"c": 1,}, "a": 1}',
    ]
    invalid += ['{"a": 1}, "b": 2', '{"a": "x\ty"}', '{"b": [1,], "a": 1}']
    parsed = evaluate(
        spark,
        lambda value: parse_object(value, build_string_schema("a")),
        [*valid, *invalid],
    )
    assert parsed == [[(value,)] for value in valid.values()] + [[]] * len(invalid)


def test_strip_and_title_case_match_python(spark):
    names = [
        "PT BANK-KITA",
        "\xa0 émile o'neil 3m\t\n",
        "a1b c",
        "",
        " ",
        "(abc) 📈def",
    ]
    actual = evaluate(spark, lambda name: text.title_case(text.strip(name)), names)
    assert actual == [name.strip().title() for name in names]


def test_case_folding_preserves_string_length(spark):
    texts = ["İİİ Karena", "ÉSTRAẞE 📈 ΟΔΟΣ"]
    assert [len(folded) for folded in evaluate(spark, text.fold, texts)] == [
        len(t) for t in texts
    ]
