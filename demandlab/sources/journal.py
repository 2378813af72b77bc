"""A write-ahead journal that applies table changes exactly once, even if a job is interrupted.

Adding new counts to existing ones is not idempotent: a retry would double-count. Each change is
therefore written to a staging directory first, leaving the tables untouched, and then published to
them. Publishing is idempotent, and a marker file after each phase tells a restarted job where to
resume. A journal supports only one writer at a time.
"""

import logging
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from demandlab.errors import InputError
from demandlab.runtime import concurrently
from demandlab.sources import files
from demandlab.sources.tables import overwrite_table

logger = logging.getLogger(__name__)

# Writes staged rows to their target table. Must be idempotent.
Publisher = Callable[[DataFrame], object]


@dataclass(frozen=True)
class StagedChange:
    """A pending change and its staging directory."""

    number: int
    staging_path: str

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows to the staging directory and read them back."""
        return overwrite_table(rows, f"{self.staging_path}/{name}")


@dataclass(frozen=True)
class Journal:
    """A log of numbered changes at ``path``. Staged data without a publisher is intermediate."""

    spark: SparkSession
    path: str
    publishers: Mapping[str, Publisher]

    def commit(self, change_id: int, prepare: Callable[[StagedChange], object]) -> None:
        """Stage and publish a change, skipping any phases completed by an earlier attempt."""
        if not files.exists(self.spark, self._staged_marker(change_id)):
            prepare(StagedChange(change_id, f"{self.path}/rows"))
            files.touch(self.spark, self._staged_marker(change_id))
        self._publish(change_id)

    def commit_next(self, prepare: Callable[[StagedChange], object]) -> None:
        """Publish any change left staged by an interrupted run, then commit a new one."""
        change_id = self._first_unpublished()
        if any(files.list_names(self.spark, f"{self.path}/staged/{change_id}")):
            self._publish(change_id)
            change_id += 1
        self.commit(change_id, prepare)

    def _first_unpublished(self) -> int:
        """Return the first unpublished change ID.

        Changes are published in order, so exponential search avoids listing the full history.
        """
        upper_bound = 1
        while self._is_published(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda i: not self._is_published(i)
        )

    def _staged_marker(self, change_id: int) -> str:
        return f"{self.path}/staged/{change_id}/{'-'.join(sorted(self.publishers))}"

    def _published_marker(self, change_id: int) -> str:
        return f"{self.path}/published/{change_id}"

    def _is_published(self, change_id: int) -> bool:
        return files.exists(self.spark, self._published_marker(change_id))

    def _publish(self, change_id: int) -> None:
        if self._is_published(change_id):
            return
        if not files.exists(self.spark, self._staged_marker(change_id)):
            raise InputError(
                f"Repeat the interrupted job of {self.path} with the same tables"
            )

        def publish(name: str) -> None:
            self.publishers[name](self.spark.read.parquet(f"{self.path}/rows/{name}"))

        concurrently(self.spark, publish, self.publishers)
        files.touch(self.spark, self._published_marker(change_id))
        logger.info("Published change %d of %s", change_id, self.path)
