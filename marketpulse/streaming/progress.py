"""What each micro-batch read and wrote, kept in a table beside the stream's output."""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

from marketpulse.sources import sinks as SK

MEASURES = ("rows_read", "startups", "rejected", "rows_written")
BATCH_COUNTS = "batch_id bigint, " + ", ".join(f"{name} bigint" for name in MEASURES)


class BatchCounts(StreamingQueryListener):
    """Stores the observed counts of one query's batches under ``path``, a folder for each batch.

    A query keeps its progress of the last batches only, so a service adds this listener
    to have all of them. ``finish`` waits for the last batch and removes the listener.
    """

    def __init__(self, query: StreamingQuery, path: str):
        self.query, self.path, self.ended = query, path, threading.Event()
        self.spark = SparkSession.active()
        self.spark.streams.addListener(self)
        for progress in query.recentProgress:  # batches that ended before
            self.store(progress)

    def store(self, progress) -> None:
        counts = {name: value for observed in progress.observedMetrics.values() for name, value in observed.asDict().items()}
        if counts.get("rows_read"):
            row = (progress.batchId, *[int(counts.get(name) or 0) for name in MEASURES])
            self.spark.createDataFrame([row], BATCH_COUNTS).coalesce(1).write.mode("overwrite").parquet(
                os.path.join(self.path, f"batch={progress.batchId}"))

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if str(event.progress.runId) == str(self.query.runId):
            self.store(event.progress)

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == str(self.query.runId):
            self.ended.set()

    def finish(self, seconds: float = 60) -> None:
        """Once the query has ended: wait until its last batch is stored."""
        self.ended.wait(seconds)
        for progress in self.query.recentProgress:  # whatever ended before the listener heard of the query
            self.store(progress)
        self.spark.streams.removeListener(self)


def read_batch_counts(spark: SparkSession, path: str) -> DataFrame:
    """``batch_id, rows_read, startups, rejected, rows_written`` of every batch that read something."""
    return SK.read_if_present(spark, path, BATCH_COUNTS).select("batch_id", *MEASURES)
