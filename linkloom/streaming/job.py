"""Base class and shared settings for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linkloom.session import set_defaults
from linkloom.storage.files import Folder
from linkloom.storage.scratch import materialize, scratch_scope

# State is unbounded without a watermark, so store it on executor disks in RocksDB with changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class FeedJob(ABC):
    """Consumes a feed and maintains tables in ``folder``, alongside the streaming checkpoint.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID. Table writes are
    idempotent per batch ID, so each row of the feed is applied exactly once.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def transform(self, feed: DataFrame) -> DataFrame:
        """Apply streaming transformations, including stateful ones, before ``foreachBatch``."""
        return feed

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Update the job's tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``trigger_interval``. Without one, process the available data and stop.

        Any ``STATE_SETTINGS`` that are not already set are applied to the session.
        """
        set_defaults(feed.sparkSession, STATE_SETTINGS)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(feed)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, feed: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(feed).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs its stateful operators exactly once. It also moves the joins out of the
        # streaming query's session, where Spark disables adaptive query execution.
        with scratch_scope():
            self.apply(materialize(batch_df, self.folder.spark), str(batch_id))
