"""Base class and shared helpers for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from platewise.sources.scratch import materialize, scratch_scope

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_start_lock = threading.Lock()


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Start streams with RocksDB unless a state store is configured, since state grows with the reviews seen."""
    with _start_lock:
        configured_provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        spark.conf.set(
            _STATE_STORE_PROVIDER_KEY, configured_provider or _ROCKSDB_PROVIDER
        )
        try:
            yield
        finally:
            if not configured_provider:
                spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def deduplicate_stream(stream: DataFrame, *key: str) -> DataFrame:
    """Keep only the first row per key. Duplicates may arrive months late, so there is no watermark.

    Spark shuffles a stream's rows before deduplicating, so duplicates within each Arrow batch are
    dropped first. This limits skew: even a key with a third of all rows sends few of them to its task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(list(key), use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


def deduplicate_review_stream(reviews: DataFrame, *columns: str) -> DataFrame:
    """Select ``review_id`` and the given columns, deduplicated by ``review_id``."""
    return deduplicate_stream(reviews.select("review_id", *columns), "review_id")


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables in one folder and resumes from it on restart.

    Spark replays an unfinished batch with the same batch id, and table writes are idempotent per
    batch id, so no row is lost or counted twice.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime='1 minute'``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)
        with _default_to_rocksdb(self.spark):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run exactly once, however often ``store`` reads it.
        with scratch_scope(self.spark):
            self.store(materialize(batch, self.spark), batch_id)
