"""Helpers for starting streaming queries that merge micro-batches into tables."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from demandlab.errors import InputError
from demandlab.sources import files
from demandlab.sources.journal import StagedChange, Journal, Publisher
from demandlab.sources.tables import Table


def bind_table_to_state(table: Table, state_path: str) -> None:
    """Bind a stream's output table to its state directory, raising if they do not match.

    New state with an existing table would double-count every file, and existing state with a new
    table would skip the files already processed.
    """
    spark = table.spark
    identity_dir = f"{state_path}/identity"
    stream_id = next(files.list_names(spark, identity_dir), None)
    owner_id = table.owner()
    if owner_id and owner_id == stream_id:
        return
    if owner_id or files.find_first_data_file(spark, table.path):
        raise InputError(
            f"{table.path} was not written by the stream with the state {state_path}"
        )
    if files.exists(spark, f"{state_path}/journal"):
        raise InputError(
            f"The state {state_path} belongs to another table than {table.path}"
        )
    stream_id = stream_id or uuid.uuid4().hex
    files.touch(spark, f"{identity_dir}/{stream_id}")
    table.record_owner(stream_id)


def start_merge_stream(
    stream_df: DataFrame,
    merge_batch: Callable[[DataFrame, StagedChange], object],
    publishers: Mapping[str, Publisher],
    state_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a stream that stages changes with ``merge_batch`` and publishes them exactly once.

    ``every`` is the trigger interval, such as "1 minute". If unset, the stream processes all
    available files and stops. On restart, Spark replays an unfinished batch with the same batch ID,
    which the journal uses to detect the replay.
    """
    journal = Journal(stream_df.sparkSession, f"{state_path}/journal", publishers)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal.commit(batch_id, lambda change: merge_batch(batch_df, change))

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{state_path}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(commit_batch).start()
