"""Checksums that distinguish a replayed batch from a different batch with the same name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64, zeroifnull

from bursalens.sources.keyed_table import Batch

# A prime small enough that summing the remainders of trillions of rows does not overflow 64 bits.
_MODULUS = 1_048_573


def checksum(*columns: str) -> Column:
    """Build an order-independent `checksum` aggregate that is additive across groups."""
    return F.sum(xxhash64(*columns) % _MODULUS).alias("checksum")


def batch_from_checksums(
    name: str, group_checksums: DataFrame, stands_for: Column | None = None
) -> Batch:
    """Build a `Batch` fingerprinted by its group count and the sum of the groups' `checksum` values.

    Re-aggregated groups yield the same fingerprint if `stands_for` gives each row's original group count.
    """
    group_count = count("*") if stands_for is None else zeroifnull(F.sum(stands_for))
    return Batch(
        name,
        "{}_{}".format(*group_checksums.agg(group_count, F.sum("checksum")).first()),
    )
