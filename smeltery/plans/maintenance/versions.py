"""Slowly changing dimension (SCD) Type 2 history with support for late-arriving changes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from smeltery.functions.sql import named_columns, quote
from smeltery.operators.frames import with_expressions
from smeltery.operators.joins import broadcast_if_small, lookup
from smeltery.operators.merging import replace_keys
from smeltery.operators.ranking import max_row_per_key
from smeltery.sources.tables import StoredTable
from smeltery.sources.workspace import Workspace


@dataclass(frozen=True)
class ChangeHistory:
    """SCD Type 2 history of a table's ``tracked`` columns, keyed by ``id``.

    A change that repeats the previous values creates no new version unless a late-arriving change
    falls between the two. ``states`` therefore stores every change, and ``versions`` stores the
    history derived from them. Both are hash-partitioned by id into ``buckets`` partitions.
    """

    states: StoredTable
    versions: StoredTable
    tracked: Sequence[str]
    buckets: int = 16

    def start_from(self, silver_df: DataFrame) -> None:
        """Create each id's initial version from a full load, unless the history already exists.

        Rows are deduplicated by id, keeping the one that sorts highest by the tracked columns.
        """
        for table in (self.states, self.versions):
            table.recover()
        if not self.states.generation:
            deduplicated_df = max_row_per_key(
                silver_df.select("id", *self._columns), ["id"], self.tracked
            )
            initial_df = with_expressions(
                deduplicated_df, changed_at="NULL", update_id="NULL"
            )
            self.states.write(self._as_states(initial_df), ["bucket"])
        if not self.versions.generation:
            self.versions.write(self._number(self.states.read()), ["bucket"])

    def load(self, updates_df: DataFrame) -> None:
        """Merge cleaned updates into the history and renumber versions for the affected ids only.

        Among updates with the same id and timestamp, the highest ``update_id`` is kept. Loads are
        idempotent and order-independent, so an interrupted load is safe to rerun.
        """
        with Workspace(self.states.spark, "history") as workspace:
            affected_ids = workspace.save(updates_df.select("id").distinct())
            if affected_ids.counted:
                existing_df = lookup(
                    self.states.read(),
                    broadcast_if_small(affected_ids.rows),
                    "id",
                    "left_semi",
                )
                combined_df = existing_df.unionByName(self._as_states(updates_df))
                states = workspace.save(
                    max_row_per_key(combined_df, ["id", "valid_from"], ["update_id"])
                )
                replace_keys(self.states, affected_ids.rows, states.rows)
                replace_keys(
                    self.versions,
                    affected_ids.rows,
                    workspace.save(self._number(states.rows)).rows,
                )

    def read(self) -> DataFrame:
        """Return one row per ``id`` and ``version``, valid over ``[valid_from, valid_to)``."""
        return self.versions.read().drop("bucket")

    @property
    def _columns(self) -> list[str]:
        return list(map(quote, self.tracked))

    def _as_states(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.selectExpr(
            "id",
            "CAST(changed_at AS timestamp_ntz) AS valid_from",
            "bigint(update_id) AS update_id",
            *self._columns,
            f"pmod(hash(id), {self.buckets:d}) AS bucket",
        )

    def _number(self, states_df: DataFrame) -> DataFrame:
        """Drop consecutive duplicate states, assign version numbers and set ``valid_to``.

        Rows are windowed by id and day, and only one summary row per day goes through the per-id
        window. This mitigates skew by spreading a frequently updated id across many tasks.
        """
        day_window = "OVER (PARTITION BY id, day ORDER BY valid_from)"
        id_window = "OVER (PARTITION BY id ORDER BY day)"
        state_expr = f"struct({', '.join(self._columns)})"
        dated_df = with_expressions(states_df, day="date(valid_from)", state=state_expr)
        last_state_agg = named_columns(last="max(struct(valid_from, state)).state")
        end_of_day_df = dated_df.groupBy("id", "day").agg(*last_state_agg)
        start_of_day_df = end_of_day_df.selectExpr(
            "id", "day", f"lag(last) {id_window} AS carried"
        )
        previous_state_expr = f"coalesce(lag(state) {day_window}, carried) AS before"
        changes_df = lookup(dated_df, start_of_day_df, ["id", "day"]).selectExpr(
            "*", previous_state_expr
        )
        changes_df = changes_df.filter("NOT (state <=> before)")
        daily_df = changes_df.groupBy("id", "day").agg(
            *named_columns(opened="count(*)", first="min(valid_from)")
        )
        day_boundaries_df = daily_df.selectExpr(
            "id",
            "day",
            f"sum(opened) {id_window} - opened AS earlier",
            f"lead(first) {id_window} AS following",
        )
        return lookup(changes_df, day_boundaries_df, ["id", "day"]).selectExpr(
            "id",
            f"int(earlier + row_number() {day_window}) AS version",
            "valid_from",
            f"coalesce(lead(valid_from) {day_window}, following) AS valid_to",
            "update_id",
            *self._columns,
            "bucket",
        )
