"""Deduplicate and count live feed messages, routing late and invalid ones to side tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from demandlab.functions.clock import add_hours
from demandlab.operators.cleaning import clean_trips, rejected_trips
from demandlab.operators.joins import add_counts
from demandlab.operators.panel import KEYS
from demandlab.sources import schemas
from demandlab.sources.journal import StagedChange
from demandlab.sources.ledger import MessageLedger
from demandlab.sources.schemas import BIGINT
from demandlab.sources.tables import DailyTable, replace_partitions
from demandlab.streaming.runner import bind_table_to_state, start_merge_stream

# A message is late if it was sent more than this many hours after its pickup hour began.
GRACE_HOURS = 3

COUNTS_SCHEMA = schemas.build_schema(
    schemas.ZONE_HOUR, on_time_count=BIGINT, late_count=BIGINT
)


def counts_table(spark: SparkSession, output_path: str) -> DailyTable:
    """Return the table of on-time and late counts per zone and hour."""
    return DailyTable(spark, f"{output_path}/counts", COUNTS_SCHEMA)


def start_feed_intake(
    feed_df: DataFrame,
    output_path: str,
    state_path: str,
    every: str | None = None,
    grace_hours: int = GRACE_HOURS,
) -> StreamingQuery:
    """Start a stream that ingests the feed into the ``counts``, ``late`` and ``quarantine`` tables.

    Lateness is based on each message's own timestamps, so arrival order does not matter. The two
    side tables are partitioned by micro-batch, and a replayed batch overwrites its partition.
    """
    spark = feed_df.sparkSession
    ledger = MessageLedger(spark, f"{state_path}/ledger")
    counts = counts_table(spark, output_path)
    bind_table_to_state(counts, state_path)
    is_late = col("sent_at") > add_hours(col("pickup_hour"), lit(grace_hours))

    def merge_batch(batch_df: DataFrame, change: StagedChange) -> None:
        new_df = change.stage("messages", ledger.unseen(batch_df))
        valid_df = clean_trips(new_df, *schemas.MESSAGE.names)
        change.stage(
            "late", valid_df.filter(is_late).withColumn("batch", lit(change.number))
        )
        change.stage(
            "quarantine", rejected_trips(new_df).withColumn("batch", lit(change.number))
        )
        batch_counts_df = valid_df.groupBy(*KEYS).agg(
            count_if(~is_late).alias("on_time_count"),
            count_if(is_late).alias("late_count"),
        )
        change.stage(
            "counts", add_counts(counts.same_day_rows(valid_df), batch_counts_df, KEYS)
        )

    publishers = {
        "messages": ledger.record,
        "late": lambda df: replace_partitions(df, f"{output_path}/late", "batch"),
        "quarantine": lambda df: replace_partitions(
            df, f"{output_path}/quarantine", "batch"
        ),
        "counts": counts.replace_days,
    }
    return start_merge_stream(feed_df, merge_batch, publishers, state_path, every)
