"""Run a streaming job indefinitely or until all available data has been processed."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shiftledger.operators.staging import scratch_scope
from shiftledger.session import changed_settings
from shiftledger.sources.namespace import Namespace


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the micro-batch handler that maintains the ``result`` table.

    The checkpoint is stored in the namespace alongside the tables, so a job restarted on the same
    namespace resumes where it left off. ``settings`` apply only to this job: a query copies the
    session configuration at startup, so they are overridden only while it starts.
    """

    namespace: Namespace
    result: str
    stream: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a Spark trigger, such as ``processingTime="5 minutes"``."""
        writer = (
            self.stream.writeStream.foreachBatch(self._run_batch)
            .outputMode(self.output_mode)
            .option(
                "checkpointLocation", self.namespace.path(f"_checkpoints/{self.result}")
            )
        )
        with changed_settings(self.stream.sparkSession, self.settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the result table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Refresh the namespace and read the result table."""
        self.namespace.refresh()
        return self.namespace.read(self.result)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply_batch(batch_df, batch_id)
