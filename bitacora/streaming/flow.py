"""Start, stop and resume streaming queries."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bitacora import storage
from bitacora.session import get_partition_count
from bitacora.sources.templates import Template

# Maps each worksheet template to a streaming DataFrame of its raw rows.
Streams = Mapping[Template, DataFrame]

# Without a watermark, state grows with the data. RocksDB keeps it on disk rather than on the heap,
# changelog checkpointing makes checkpoint cost scale with batch size rather than state size, and state
# format version 3 keeps join state in one store per partition instead of four.
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
STATE_SETTINGS = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_SETTINGS_LOCK = threading.Lock()


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs, skipping the state store settings if a provider is already set."""
    with _SETTINGS_LOCK:
        settings = {"spark.sql.shuffle.partitions": str(get_partition_count(spark))}
        if spark.conf.get(STATE_PROVIDER, None) is None:
            settings |= STATE_SETTINGS
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class Flow:
    """A set of named stream writers, with a ``read`` callable that loads their output.

    Checkpoints are stored in ``out_dir`` next to the output tables, so queries always resume where they stopped.
    """

    spark: SparkSession
    out_dir: str
    writers: Mapping[str, DataStreamWriter]
    read: Callable[[], DataFrame]

    def start(self, **trigger: object) -> list[StreamingQuery]:
        """Start the queries with the given Spark trigger, such as ``processingTime="1 minute"``."""
        with _state_defaults(self.spark):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=storage.join(self.out_dir, "_progress", name)
                )
                for name, writer in self.writers.items()
            ]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the queries, and return the output written so far."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()
