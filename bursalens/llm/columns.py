"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32, translate


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z regardless of locale, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
