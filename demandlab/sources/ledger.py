"""Track processed feed messages to deduplicate them, however late the duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession

from demandlab.sources import schemas
from demandlab.sources.tables import DailyTable


class MessageLedger:
    """The IDs of all processed messages, partitioned by send date.

    Duplicates share the original's ``sent_at``, so only a batch's own dates need to be scanned.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ids = DailyTable(spark, path, schemas.MESSAGE, "sent_at", "sent_date")

    def unseen(self, messages_df: DataFrame) -> DataFrame:
        """Return the messages not yet in the ledger, deduplicated by ``message_id``."""
        seen_df = self._ids.same_day_rows(messages_df)
        # Map-side deduplication keeps a heavily resent message from skewing the shuffle.
        return messages_df.dropDuplicates(["message_id"]).join(
            seen_df, "message_id", "left_anti"
        )

    def record(self, messages_df: DataFrame) -> None:
        """Mark messages as processed. Recording a message twice is safe."""
        self._ids.append(messages_df)
