"""Date and period helpers in the exchange's time zone, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    floor,
    inline,
    lit,
    struct,
    to_date,
    trunc,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The exchange uses UTC+7 with no daylight saving time.
EXCHANGE_OFFSET = timedelta(hours=7)
INTERVALS = ("daily", "monthly", "yearly")

_OFFSET_SECONDS = int(EXCHANGE_OFFSET.total_seconds())
_DAY_SECONDS = 86_400
_TRUNCATION = {"monthly": "month", "yearly": "year"}


def exchange_day(instant: Column | str) -> Column:
    """Return the date of a timestamp in the exchange's time zone."""
    epoch_days = floor((unix_seconds(instant) + _OFFSET_SECONDS) / _DAY_SECONDS)
    return date_from_unix_date(epoch_days.cast("int"))


def exchange_time_to_utc(local_time: Column) -> Column:
    """Convert a date or timezone-naive timestamp in exchange local time to a UTC timestamp."""
    local_time_str = local_time.cast("timestamp_ntz").cast("string")
    return concat(local_time_str, lit(f" {timezone(EXCHANGE_OFFSET)}")).cast(
        "timestamp"
    )


def exchange_midnight(day: date) -> datetime:
    """Return the start of `day` in the exchange's time zone."""
    return datetime.combine(day, time.min, timezone(EXCHANGE_OFFSET))


def years_before(day: date, years: int) -> date:
    """Subtract `years` from a date, clamping 29 February to the 28th in non-leap years."""
    month_start = day.replace(year=day.year - years, day=1)
    shifted = month_start + timedelta(days=day.day - 1)
    return shifted if shifted.month == day.month else shifted - timedelta(days=1)


def period_start(day: Column | str, interval: str) -> Column:
    """Truncate `day` to the start of its daily, monthly or yearly period."""
    if interval not in INTERVALS:
        raise ValueError(f"interval must be one of {INTERVALS}, not {interval!r}")
    return to_date(day) if interval == "daily" else trunc(day, _TRUNCATION[interval])


def explode_periods(day: Column | str, intervals: Sequence[str] = INTERVALS) -> Column:
    """Explode `day` into one (`interval`, `period`) row for each period that contains it."""
    periods = [
        struct(
            lit(interval).alias("interval"), period_start(day, interval).alias("period")
        )
        for interval in intervals
    ]
    return inline(array(*periods))


def iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def dates_to_timestamp_ntz(data_type: DataType) -> DataType:
    """Recursively replace `DateType` with `TimestampNTZType` in a data type.

    Document stores have no date type. A single cast to the result converts dates to midnight timestamps.
    """
    if isinstance(data_type, DateType):
        return TimestampNTZType()
    if isinstance(data_type, ArrayType):
        return ArrayType(dates_to_timestamp_ntz(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, dates_to_timestamp_ntz(data_type.valueType))
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, dates_to_timestamp_ntz(f.dataType)) for f in data_type]
        )
    return data_type
