"""Streaming jobs that update silver tables, the mart and quality reports from raw records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from smeltery.company import EMPLOYEES
from smeltery.functions.measures import DEFAULT_THRESHOLDS, Thresholds, percent
from smeltery.functions.sql import named_columns
from smeltery.operators.cleaning import conform, meets_requirements, to_silver
from smeltery.operators.frames import with_expressions
from smeltery.operators.joins import broadcast_if_small, lookup
from smeltery.operators.merging import replace_keys
from smeltery.plans.gold import mart
from smeltery.plans.maintenance.changes import apply_updates
from smeltery.plans.quality.report import missing_value_report
from smeltery.rules import TableSpec
from smeltery.session import session_defaults
from smeltery.sources import landed
from smeltery.sources.tables import StoredTable
from smeltery.sources.workspace import Workspace
from smeltery.streaming.runner import Run

# Use RocksDB for state that grows with the input; the default store keeps it all on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_silver(
    raw_df: DataFrame, spec: TableSpec, table: StoredTable, run: Run
) -> StreamingQuery:
    """Clean incoming rows and append them to a date-partitioned silver table."""
    return run.append(to_silver(raw_df, spec), table, spec.partition_columns())


def start_json_intake(
    files_df: DataFrame,
    spec: TableSpec,
    table: StoredTable,
    quarantine_table: StoredTable,
    run: Run,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Ingest a source's landed JSON files into silver and record corrupt files in quarantine."""
    json_files_df = landed.filter_files(files_df, spec.silver_name, "json")
    silver_df = to_silver(
        landed.parse_json(json_files_df, spec.columns), spec, carry=["path"]
    )
    return (
        run.branch("records").append(silver_df, table, spec.partition_columns()),
        run.branch("corrupt").append(
            landed.find_corrupt_json(json_files_df), quarantine_table
        ),
    )


def start_upsert(
    updates_df: DataFrame, spec: TableSpec, table: StoredTable, run: Run
) -> StreamingQuery:
    """Upsert each micro-batch of a change feed into a silver table, without a state store.

    Each table generation has its own checkpoint, so the full feed is replayed after a rebuild.
    """
    generation = table.generation

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.recover()
        if table.generation != generation:
            raise RuntimeError(
                f"{table.path} was rebuilt; restart the stream to merge its feed"
            )
        apply_updates(table, spec, batch_df)

    return run.branch(str(generation)).for_each_batch(updates_df, upsert_batch)


def start_quality_report(
    raw_df: DataFrame,
    datasource: str,
    table: StoredTable,
    run: Run,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Maintain a cumulative missing-value report. The state is one counter per column."""
    return run.publish(
        missing_value_report({datasource: raw_df}, thresholds), table, ["flag"]
    )


def start_department_mart(
    raw_employees_df: DataFrame,
    departments_df: DataFrame,
    table: StoredTable,
    run: Run,
    num_buckets: int = 16,
) -> StreamingQuery:
    """Incrementally update the department mart to match the batch result for all employees so far.

    The state holds partial aggregates per department and position, which give exact distinct counts
    and means. Each micro-batch emits only the changed aggregates. These are upserted into a table
    in the checkpoint directory, hash-partitioned by department into ``num_buckets``, and only the
    affected departments are replaced in the mart. ``departments_df`` is static for the run; if it
    differs after a restart, the next micro-batch fully rebuilds the mart.
    """
    audit_aggregates = {"gold_processed_at": "max(received_at)"}
    staff_totals_df = (
        to_silver(raw_employees_df, EMPLOYEES)
        .groupBy("department_id", "position")
        .agg(*named_columns(**mart.STAFF_AGGREGATES, received_at="max(received_at)"))
        .selectExpr("*", f"pmod(hash(department_id), {num_buckets:d}) AS bucket")
    )
    totals_table = StoredTable(table.spark, f"{run.checkpoint}/staff")
    checksum_expr = (
        "string(sum(xxhash64(id, name, region, budget, cost_center)::decimal(20)))"
    )
    metadata = {"departments": departments_df.selectExpr(checksum_expr).first()[0]}

    def build_mart(totals_df: DataFrame) -> DataFrame:
        mart_df = mart.with_budget_metrics(
            mart.aggregate_by_department(totals_df, departments_df, **audit_aggregates)
        )
        return mart_df.selectExpr("* EXCEPT (gold_processed_at)", *audit_aggregates)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.recover()
        table.recover()
        # Materialize the batch to regain adaptive query execution, which stateful plans disable.
        with Workspace(table.spark, "staff") as workspace:
            changes = workspace.save(batch_df)
            if not batch_id:
                totals_table.write(changes.rows, ["bucket"])
            elif changes.counted:
                replace_keys(
                    totals_table,
                    changes.rows.select("department_id", "position"),
                    changes.rows,
                )
            if not batch_id or table.notes != metadata:
                table.write(
                    build_mart(totals_table.read()),
                    mart.PARTITION_COLUMNS,
                    notes=metadata,
                )
            elif changes.counted:
                affected_keys_df = changes.rows.select("department_id")
                affected_totals_df = lookup(
                    totals_table.read(),
                    broadcast_if_small(affected_keys_df),
                    "department_id",
                    "left_semi",
                )
                replace_keys(
                    table,
                    affected_keys_df,
                    workspace.save(build_mart(affected_totals_df)).rows,
                )

    with session_defaults(staff_totals_df.sparkSession, _ROCKSDB_STATE_CONFIG):
        return run.for_each_batch(staff_totals_df, write_batch, "update")


def start_reject_rate(
    updates_df: DataFrame,
    spec: TableSpec,
    table: StoredTable,
    run: Run,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Track the daily percentage of change feed records that cleaning would reject.

    A change can be redelivered at any time, so the state keeps one entry per ``update_id``
    indefinitely. Deduplication uses an aggregate so that duplicates are combined before the
    shuffle. Each micro-batch adds only unseen changes to the stored daily counts and records its
    batch ID with them, which makes retries idempotent.
    """
    typed_df = conform(updates_df, spec)
    deliveries_df = typed_df.selectExpr(
        "update_id",
        "CAST(changed_at AS date) AS day",
        f"NOT {meets_requirements(typed_df, spec)} AS dropped",
        "current_timestamp() AS batch_time",
    )
    deduplicated_df = deliveries_df.groupBy("update_id").agg(
        *named_columns(
            day="min(day)",
            dropped="min(dropped)",
            is_new="min(batch_time) = max(batch_time)",
        )
    )
    rejected_pct = percent("rejected", "updates")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_columns = named_columns(updates="count(*)", rejected="count_if(dropped)")
        table.recover()
        with Workspace(table.spark, "rejects") as workspace:
            daily_counts = workspace.save(
                batch_df.filter("is_new").groupBy("day").agg(*count_columns)
            ).rows
            if batch_id and table.notes.get("batch") == batch_id:
                return
            if batch_id:
                daily_counts = daily_counts.union(
                    table.read().select(*daily_counts.columns)
                ).groupBy("day")
                daily_counts = daily_counts.agg(
                    *named_columns(updates="sum(updates)", rejected="sum(rejected)")
                )
            flagged_df = with_expressions(
                daily_counts,
                rejected_pct=rejected_pct,
                flag=thresholds.flag(rejected_pct),
            )
            table.write(flagged_df, notes={"batch": batch_id})

    with session_defaults(updates_df.sparkSession, _ROCKSDB_STATE_CONFIG):
        return run.for_each_batch(deduplicated_df, write_batch, "update")
