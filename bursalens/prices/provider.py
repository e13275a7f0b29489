"""Read provider-format price histories and convert them to bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, upper, when
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from bursalens.functions.calendar import exchange_time_to_utc
from bursalens.functions.numeric import nan_to_null
from bursalens.prices.bars import PROVIDER_COLUMNS
from bursalens.sources import locations, schemas
from bursalens.sources.locations import Source

# Optional corporate action columns, keyed by the provider's column names.
ACTION_COLUMNS = {"Dividends": "dividends", "Stock Splits": "stock_splits"}

_AMOUNTS = {
    name: column
    for name, column in (PROVIDER_COLUMNS | ACTION_COLUMNS).items()
    if name != "Date"
}
_HAS_OFFSET = r":\d\d(\.\d+)? ?(Z|[+-]\d\d(:?\d\d)?)$"


def read_bars(
    spark: SparkSession, source: Source, ticker: str | None = None
) -> DataFrame:
    """Read bars from a bar table or from histories (see `read_histories`). Other sources are rejected."""
    columns = locations.infer_source_schema(spark, source).names
    if "bar_time" in columns or not columns:
        return locations.read(spark, source, schemas.PRICE_BARS)
    return read_histories(spark, source, ticker)


def read_histories(
    spark: SparkSession, source: Source, ticker: str | None = None
) -> DataFrame:
    """Read histories with explicit types for numeric columns, and convert them with `from_provider`.

    `Date` keeps its source type, since providers write timestamps, local times, dates or strings.
    """
    type_overrides = dict.fromkeys(_AMOUNTS, DoubleType()) | {"Volume": LongType()}
    source_schema = locations.infer_source_schema(spark, source)
    _require_history(source_schema.names)
    schema = StructType(
        [
            StructField(f.name, type_overrides.get(f.name, f.dataType))
            for f in source_schema
        ]
    )
    return from_provider(locations.read(spark, source, schema), ticker)


def from_provider(history: DataFrame, ticker: str | None = None) -> DataFrame:
    """Convert each history row to a bar, uppercasing the ticker and replacing NaN with null.

    The ticker comes from a column or a partition directory such as `ticker=ABCDE.JK`, falling back to
    the `ticker` argument. A `Date` without a time zone is interpreted as exchange time.
    """
    _require_history(history.columns)
    has_ticker_column = "ticker" in map(str.lower, history.columns)
    if not has_ticker_column and ticker is None:
        raise ValueError(
            "The history has no ticker column, so it needs the name of one ticker."
        )

    date_col = col("Date")
    date_type = history.schema["Date"].dataType
    has_timezone = (
        date_col.rlike(_HAS_OFFSET)
        if date_type == StringType()
        else lit(date_type == TimestampType())
    )
    raw_columns = {
        name: col(name) if name in history.columns else lit(None) for name in _AMOUNTS
    }
    typed_columns = {
        name: nan_to_null(column.cast("double")) for name, column in raw_columns.items()
    }
    typed_columns["Volume"] = raw_columns["Volume"].cast("bigint")
    return history.select(
        upper("ticker" if has_ticker_column else lit(ticker)).alias("ticker"),
        when(has_timezone, date_col.cast("timestamp"))
        .otherwise(exchange_time_to_utc(date_col))
        .alias("bar_time"),
        *[typed_columns[name].alias(column) for name, column in _AMOUNTS.items()],
    )


def _require_history(columns: list[str]) -> None:
    if missing := [name for name in PROVIDER_COLUMNS if name not in columns]:
        raise ValueError(
            f"The source is no price history: it lacks {', '.join(missing)}."
        )
