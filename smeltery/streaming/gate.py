"""Buffer streaming child rows until the parent they reference has arrived."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from smeltery.functions.sql import quote
from smeltery.operators.joins import broadcast_if_small, skewed_lookup
from smeltery.sources import folders
from smeltery.sources.tables import IncompleteTableError
from smeltery.sources.workspace import Workspace
from smeltery.streaming.runner import Run

# Every micro-batch adds files to the parent key table, so compact it after this many batches.
COMPACT_EVERY = 32


@dataclass(frozen=True)
class ParentChildJoiner:
    """Emits each row of a child stream exactly once, when its parent arrives in another stream.

    An unbounded stream-stream join would keep every row in state indefinitely and send all children
    of a parent to one task. This class stores only the parent keys and pending child rows, in
    tables under ``path``, and matches them with batch joins.

    Each micro-batch writes its own directories and then commits its batch id, which determines what
    readers see. Retries are idempotent: they read the same inputs and overwrite the same paths.
    """

    spark: SparkSession
    path: str

    def start(
        self,
        children: DataFrame,
        column: str,
        parents: DataFrame,
        run: Run,
        key: str = "id",
    ) -> StreamingQuery:
        """Start a query that emits child rows whose ``column`` matches a parent's ``key``."""
        combined_df = children.selectExpr("struct(*) AS child").unionByName(
            parents.selectExpr(f"{quote(key)} AS parent"), allowMissingColumns=True
        )
        return run.for_each_batch(
            combined_df, lambda batch, number: self._admit(batch, number, column)
        )

    def released(self) -> DataFrame:
        """Return the child rows whose parent has arrived."""
        batch_id, schema = self._progress()
        df = self.spark.read.schema(schema.add("batch", "long")).parquet(
            f"{self.path}/released"
        )
        return df.filter(f"batch <= {batch_id}").drop("batch")

    def waiting(self) -> DataFrame:
        """Return the child rows whose parent has not arrived yet."""
        batch_id, schema = self._progress()
        return self.spark.read.schema(schema).parquet(self._waiting_after(batch_id))

    def _admit(self, batch: DataFrame, number: int, column: str) -> None:
        with Workspace(self.spark, "gate") as workspace:
            batch_df = workspace.save(batch).rows
            parent_keys = self._remember(
                batch_df.select("parent").dropna(), number
            ).toDF(column)
            children_df = batch_df.filter("child IS NOT NULL").select("child.*")
            schema = children_df.schema
            if number > 0:
                pending_df = self.spark.read.schema(schema).parquet(
                    self._waiting_after(number - 1)
                )
                children_df = children_df.union(pending_df)
            # Filter the parent scan down to the keys that these child rows reference.
            referenced_keys = broadcast_if_small(
                children_df.select(quote(column)).distinct()
            )
            matched_keys = parent_keys.join(
                referenced_keys, column, "left_semi"
            ).distinct()
            matched_keys = workspace.save(
                matched_keys.selectExpr("*", "true AS _released")
            ).rows
            joined_df = workspace.save(
                skewed_lookup(children_df, matched_keys, column)
            ).rows
            matched_df = joined_df.filter("_released").drop("_released")
            unmatched_df = joined_df.filter("_released IS NULL").drop("_released")
            matched_df.write.parquet(
                f"{self.path}/released/batch={number}", mode="overwrite"
            )
            unmatched_df.write.parquet(self._waiting_after(number), mode="overwrite")
        progress = {"batch": number, "schema": schema.jsonValue()}
        folders.write_marker(self.spark, f"{self.path}/_progress.json", progress)

    def _remember(self, keys_df: DataFrame, number: int) -> DataFrame:
        """Add keys to the parent key table and return the table. Duplicate keys are harmless."""
        cycle, offset = divmod(number, COMPACT_EVERY)
        current_path, previous_path = (
            f"{self.path}/parents/{i % 2}" for i in (cycle, cycle - 1)
        )
        reader = self.spark.read.schema(keys_df.schema)
        if cycle and not offset:
            keys_df = keys_df.union(reader.parquet(previous_path))
        keys_df.distinct().write.parquet(
            current_path, mode="append" if offset else "overwrite"
        )
        return reader.parquet(current_path)

    def _waiting_after(self, number: int) -> str:
        # Alternate between two directories so a batch never overwrites the input a retry needs.
        return f"{self.path}/waiting/{number % 2}"

    def _progress(self) -> tuple[int, StructType]:
        progress = folders.read_marker(self.spark, f"{self.path}/_progress.json")
        if progress is None:
            raise IncompleteTableError(
                f"the gate at {self.path} has not finished a batch"
            )
        return progress["batch"], StructType.fromJson(progress["schema"])
