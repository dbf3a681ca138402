"""Streaming reader for raw tables, and sinks shared by the streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from smeltery.functions.sql import quote
from smeltery.lake import Tables
from smeltery.rules import Feed, TableSpec
from smeltery.sources.exports import stream_source
from smeltery.sources.tables import StoredTable


def read_raw_stream(
    tables: Tables, spec: TableSpec | Feed, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a file stream using its declared schema."""
    return stream_source(tables.spark, tables.raw_path(spec), spec, files_per_batch)


@dataclass(frozen=True)
class Run:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: Directory in shared storage for the query's progress and state.
        every: Trigger interval, such as ``"1 minute"``. If unset, the query processes all
            available data and stops.
    """

    checkpoint: str
    every: str | None = None

    def branch(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subdirectory, for jobs with multiple queries."""
        return Run(f"{self.checkpoint}/{name}", self.every)

    def append(
        self, df: DataFrame, table: StoredTable, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append a stream to a table. The file sink's commit log gives exactly-once semantics."""
        if (
            table.is_complete()
            and not table.is_streamed()
            and not table.read().isEmpty()
        ):
            raise ValueError(
                f"{table.path} holds batch rows, which a stream's log would hide"
            )
        table.declare(df.schema, partition_by)
        if partition_by:
            df = df.hint("rebalance", *map(quote, partition_by))
        writer = df.writeStream.format("parquet").option("path", table.path)
        return self._start(writer.partitionBy(*partition_by))

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID. The handler must be idempotent."""
        return self._start(df.writeStream.outputMode(output_mode).foreachBatch(handler))

    def publish(
        self,
        aggregated_df: DataFrame,
        table: StoredTable,
        partition_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Overwrite a small table with the complete aggregation result after each micro-batch."""

        def overwrite_table(batch_df: DataFrame, _: int) -> None:
            table.write(batch_df, partition_by, rebalance=False)

        return self.for_each_batch(aggregated_df, overwrite_table, "complete")

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
