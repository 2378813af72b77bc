"""Parquet tables with an explicit schema, optionally partitioned by date or zone bucket."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from demandlab.errors import InputError, require_columns
from demandlab.sources import files, schemas

ZONE_BUCKETS = 32

_UNFINISHED, _FINISHED = "unfinished", "finished"


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the ``partition_col`` partitions present in ``df``."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=partition_col)


@dataclass(frozen=True)
class Table:
    """A Parquet table that is read and overwritten in full."""

    spark: SparkSession
    path: str
    schema: StructType

    def checked(self) -> Self:
        """Validate that the table is fully written and has all required columns, then return it."""
        has_success_marker = files.exists(self.spark, f"{self.path}/_SUCCESS")
        if not has_success_marker and files.exists(
            self.spark, f"{self.path}/_temporary"
        ):
            raise InputError(f"The job that writes {self.path} has not finished")
        if max(self._progress(), default="").endswith(_UNFINISHED):
            raise InputError(
                f"The backfill of {self.path} has not finished; resume it first"
            )
        sample_file = files.find_first_data_file(self.spark, self.path)
        if sample_file is not None:
            require_columns(
                self.spark.read.parquet(sample_file), self.schema.names, self.path
            )
        elif not has_success_marker:
            raise InputError(f"There is no table at {self.path}")
        return self

    def read(self) -> DataFrame:
        """Read the table. Raises if it is missing, incomplete or lacks a required column."""
        return self.checked()._scan(self.path)

    def rows_so_far(self) -> DataFrame:
        """Read the table without validation, or return an empty DataFrame if it does not exist."""
        return (
            self._scan(self.path)
            if files.exists(self.spark, self.path)
            else self._no_rows()
        )

    def write(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._require_replaceable()
        df.select(*self.schema.names).write.parquet(self.path, mode="overwrite")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        self.write(df)
        return self._scan(self.path)

    def record_progress(self, finished: bool) -> None:
        """Write a marker that tells readers whether a table built over several runs is complete."""
        marker_name = (
            f"{len(self._progress()):09}-{_FINISHED if finished else _UNFINISHED}"
        )
        files.touch(self.spark, f"{self.path}/_progress/{marker_name}")

    def _progress(self) -> list[str]:
        return list(files.list_names(self.spark, f"{self.path}/_progress"))

    def owner(self) -> str | None:
        """Return the ID of the stream that owns this table, if any."""
        return next(files.list_names(self.spark, f"{self.path}/_owner"), None)

    def record_owner(self, stream_id: str) -> None:
        """Mark a stream as the table's owner until the next full overwrite."""
        files.touch(self.spark, f"{self.path}/_owner/{stream_id}")

    def _require_replaceable(self, *allowed_prefixes: str) -> None:
        """Raise if the path has non-table content, so a mistyped path cannot delete it."""
        for name in files.list_names(self.spark, self.path):
            if not name.startswith(
                ("part-", *files.HIDDEN_PREFIXES, *allowed_prefixes)
            ):
                raise InputError(
                    f"{self.path} holds {name}, so it is not a table to replace"
                )

    def _scan(self, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def _no_rows(self) -> DataFrame:
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).select(*null_cols).limit(0)


@dataclass(frozen=True)
class DailyTable(Table):
    """A table partitioned by date, so updates rewrite only the affected partitions."""

    time_column: str = "pickup_hour"
    day_column: str = "pickup_date"

    def days_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct dates as strings. Size is bounded by date range, not row count."""
        days_df = (
            df.select(self._day())
            .distinct()
            .select(col(self.day_column).cast("string"))
        )
        return sorted(day for (day,) in days_df.collect())

    def stored_days(self) -> list[str]:
        """List the partition dates. Raises on data outside a partition, which reads would miss."""
        prefix = f"{self.day_column}="
        entries = files.list_names(self.spark, self.path)
        names = [name for name in entries if not name.startswith(files.HIDDEN_PREFIXES)]
        if not all(name.startswith(prefix) for name in names):
            raise InputError(
                f"{self.path} is not laid out in one folder per {self.day_column}"
            )
        return sorted(name.removeprefix(prefix) for name in names)

    def folder_of(self, day: str) -> str:
        """Return the partition path for a date."""
        return f"{self.path}/{self.day_column}={day}"

    def rows_on(self, days: list[str]) -> DataFrame:
        """Read the given date partitions without listing files in any others."""
        existing_days = sorted(set(days).intersection(self.stored_days()))
        return (
            self._scan(*map(self.folder_of, existing_days))
            if existing_days
            else self._no_rows()
        )

    def same_day_rows(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the dates present in ``df``."""
        return self.rows_on(self.days_of(df)) if self.stored_days() else self._no_rows()

    def write(self, df: DataFrame) -> None:
        """Overwrite all partitions with ``df``. Raises if the path holds another kind of table."""
        self._require_replaceable(f"{self.day_column}=")
        if any(
            name.startswith("part-") for name in files.list_names(self.spark, self.path)
        ):
            existing_df = self.spark.read.parquet(
                files.find_first_data_file(self.spark, self.path)
            )
            require_columns(
                existing_df, self.schema.names, f"the table to replace at {self.path}"
            )
        writer = self._by_day(df).write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path, mode="overwrite", partitionBy=self.day_column)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``."""
        replace_partitions(self._by_day(df), self.path, self.day_column)

    def append(self, df: DataFrame) -> None:
        """Append rows to their date partitions."""
        self._by_day(df).write.parquet(
            self.path, mode="append", partitionBy=self.day_column
        )

    def _day(self) -> Column:
        return col(self.time_column).cast("date").alias(self.day_column)

    def _by_day(self, df: DataFrame) -> DataFrame:
        # Rebalance so small partitions get one file and skewed ones are split across tasks.
        return df.select(*self.schema.names, self._day()).hint(
            "rebalance", self.day_column
        )


@dataclass(frozen=True)
class ZoneTable(Table):
    """A table partitioned by zone hash bucket, so updates rewrite only the affected buckets."""

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct bucket IDs for the zones in ``df``."""
        return [bucket for (bucket,) in df.select(self._bucket()).distinct().collect()]

    def rows_in(self, buckets: list[int]) -> DataFrame:
        """Read the given bucket partitions without listing files in any others."""
        requested_dirs = {f"zone_bucket={bucket}" for bucket in buckets}
        existing_dirs = sorted(
            requested_dirs.intersection(files.list_names(self.spark, self.path))
        )
        paths = [f"{self.path}/{name}" for name in existing_dirs]
        return self._scan(*paths) if paths else self._no_rows()

    def replace_buckets(self, df: DataFrame) -> None:
        """Overwrite only the bucket partitions present in ``df``."""
        bucketed_df = df.select(*self.schema.names, self._bucket()).hint(
            "rebalance", "zone_bucket"
        )
        replace_partitions(bucketed_df, self.path, "zone_bucket")

    def _bucket(self) -> Column:
        return pmod(F.hash("pickup_zone"), lit(ZONE_BUCKETS)).alias("zone_bucket")


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    return Table(df.sparkSession, path, df.schema).replace(df)


def panel_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the demand panel table. Batch, backfill, feed and streaming jobs share this layout."""
    return DailyTable(spark, path, schemas.PANEL)


def feature_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the feature table used for model training."""
    return DailyTable(spark, path, schemas.FEATURES)
