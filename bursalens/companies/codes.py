"""Join keys across domains: a company's ticker is its stock code plus the exchange suffix."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, upper

TICKER_SUFFIX = ".JK"


def code_to_ticker(code: Column | str) -> Column:
    return concat(upper(code), lit(TICKER_SUFFIX))


def ticker_to_code(ticker: Column | str) -> Column:
    return regexp_replace(upper(ticker), rf"{re.escape(TICKER_SUFFIX)}\z", "")
