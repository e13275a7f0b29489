"""Helpers for starting streaming queries with a processing-time or available-now trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bursalens.sources import workspace


def start(
    writer: DataStreamWriter, target: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a checkpointed query that runs every `trigger_interval`, such as "1 minute".

    Without an interval, the query processes all available data and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{target}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    target: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call `write_batch` with each micro-batch and its ID. A restart may replay the last batch."""

    def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with workspace.scope():
            write_batch(batch_df, batch_id)

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(write_with_cleanup),
        target,
        trigger_interval,
    )


def for_each_change(
    aggregated_df: DataFrame,
    write_updates: Callable[[DataFrame], None],
    target: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call `write_updates` with the rows of a streaming aggregation updated by each micro-batch.

    Stateful queries run without adaptive query execution and update their state every time a batch
    is evaluated, so the updates are materialized once and read in the session that started the query.
    """

    def materialize_and_write(updates_df: DataFrame, _: int) -> None:
        write_updates(workspace.materialize(updates_df, aggregated_df.sparkSession))

    return for_each_batch(
        aggregated_df, materialize_and_write, target, trigger_interval
    )
