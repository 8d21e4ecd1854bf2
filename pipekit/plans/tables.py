"""Jobs on versioned tables: the profile table's merges, deletes, history and maintenance, and
layout jobs (compaction, Z-order) on the event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.operators.dedup import keep_top
from pipekit.operators.versioned import VersionedTable, VersionedTableError
from pipekit.plans.deduplication import latest_change_per_user
from pipekit.session import checkpointed, read_table, work_dir
from pipekit.sources.files import write_parquet

PROFILE_CHANGE_COLUMNS = ["user_id", "full_name", "email", "country_code", "tier", "updated_at"]
INACTIVE_LOW_VALUE = "lifetime_value < 1 AND is_active = false"


def change_rows(changes: DataFrame) -> DataFrame:
    """Profile changes in the profile table's column names (changed_at becomes updated_at)."""
    return changes.select("user_id", "full_name", "email", "country_code", "tier",
                          F.col("changed_at").alias("updated_at"))


def latest_profile_changes(changes: DataFrame) -> DataFrame:
    """One change per user_id (NULL one group): highest batch, latest changed_at, greatest change_id."""
    return change_rows(latest_change_per_user(changes))


def merge_profile_batches(spark: SparkSession, table: VersionedTable, changes: DataFrame,
                          quarantine_path: str | None = None) -> list[int]:
    """Apply a change feed batch by batch, in batch_id order; one table version per batch.

    Changes without user_id are quarantined; redelivered copies (same change_id) count once.
    Within a batch the latest change per user wins (changed_at, NULL lowest, then change_id).
    Applied batch ids are recorded in the commits with a checksum of their changes: replaying an applied
    batch is a no-op, and a batch that comes again with other changes, such as its second half, is an error.
    Returns the batch ids applied by this call.
    """
    if quarantine_path:
        write_parquet(changes.filter(F.col("user_id").isNull()), quarantine_path)
    feed = changes.filter(F.col("user_id").isNotNull()).dropDuplicates(["change_id"]).transform(checkpointed)
    checksum = F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(F.xxhash64("change_id"))))
    batches = feed.groupBy("batch_id").agg(checksum.alias("changes")).orderBy("batch_id").collect()
    done = {c.parameters.get("batch_id"): c.parameters.get("changes") for c in table.commits()}
    split = [b.batch_id for b in batches if done.get(b.batch_id, b.changes) != b.changes]
    if split:
        raise VersionedTableError(f"batches {split} were applied before with other changes; a batch must come whole")
    applied = []
    for batch_id, changes in batches:
        if batch_id in done:
            continue
        batch = feed.filter(F.col("batch_id") == F.lit(batch_id))
        latest = keep_top(batch, ["user_id"], [F.col("changed_at").desc_nulls_last(), F.col("change_id").desc()])
        table.upsert(change_rows(latest), ["user_id"], parameters={"batch_id": int(batch_id), "changes": changes})
        applied.append(int(batch_id))
    return applied


def profile_table_with_history(spark: SparkSession, root: str, path: str) -> VersionedTable:
    """Version 0 = profiles, 1 = merge of the latest changes (tier, updated_at), 2 = delete of
    inactive low-value users."""
    table = VersionedTable(spark, path)
    table.write(read_table(spark, root, "user_profiles"))
    table.upsert(latest_profile_changes(read_table(spark, root, "profile_updates")), ["user_id"],
                 update_columns=["tier", "updated_at"])
    table.delete_where(INACTIVE_LOW_VALUE)
    return table


# ---------------------------------------------------------------- entry points over a table folder

def _profile_table(spark: SparkSession, root: str, name: str) -> VersionedTable:
    table = VersionedTable(spark, work_dir(spark, name) + "/user_profiles")
    table.write(read_table(spark, root, "user_profiles"), bucket_by=["user_id"])
    return table


def table_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    table = _profile_table(spark, root, "profiles_upsert")
    table.upsert(latest_profile_changes(read_table(spark, root, "profile_updates")), ["user_id"],
                 update_columns=["tier", "updated_at"])
    return table.read()


def table_upsert_all_columns_job(spark: SparkSession, root: str) -> DataFrame:
    table = _profile_table(spark, root, "profiles_upsert_all")
    table.upsert(latest_profile_changes(read_table(spark, root, "profile_updates")), ["user_id"])
    return table.read()


def table_update_only_job(spark: SparkSession, root: str) -> DataFrame:
    table = _profile_table(spark, root, "profiles_update_only")
    table.upsert(latest_profile_changes(read_table(spark, root, "profile_updates")), ["user_id"], insert_all=False)
    return table.read()


def table_delete_where_job(spark: SparkSession, root: str) -> DataFrame:
    table = _profile_table(spark, root, "profiles_delete")
    table.delete_where(INACTIVE_LOW_VALUE)
    return table.read()


def table_time_travel_version_job(spark: SparkSession, root: str, version: int = 1) -> DataFrame:
    table = profile_table_with_history(spark, root, work_dir(spark, "profiles_history") + "/user_profiles")
    return table.read(version=version)


def table_time_travel_timestamp_job(spark: SparkSession, root: str) -> DataFrame:
    table = profile_table_with_history(spark, root, work_dir(spark, "profiles_history") + "/user_profiles")
    commits = table.commits()
    between = commits[1].committed_at + (commits[2].committed_at - commits[1].committed_at) / 2
    return table.read(timestamp=between)


def table_restore_job(spark: SparkSession, root: str) -> DataFrame:
    table = profile_table_with_history(spark, root, work_dir(spark, "profiles_history") + "/user_profiles")
    table.restore(version=0)
    return table.read()


def table_history_job(spark: SparkSession, root: str) -> DataFrame:
    table = profile_table_with_history(spark, root, work_dir(spark, "profiles_history") + "/user_profiles")
    table.restore(version=0)
    return table.history(limit=20).select("version", "operation", "num_rows", "committed_at")


def table_vacuum_job(spark: SparkSession, root: str) -> DataFrame:
    table = profile_table_with_history(spark, root, work_dir(spark, "profiles_history") + "/user_profiles")
    table.vacuum()
    table.vacuum(retention_hours=0, allow_short_retention=True)
    rows = [(c.version, table.readable(c.version)) for c in table.commits()]
    return spark.createDataFrame(rows, "version bigint, readable boolean")


def table_compact_job(spark: SparkSession, root: str, small_files: int = 200) -> DataFrame:
    table = VersionedTable(spark, work_dir(spark, "events_compact") + "/events")
    table.write(read_table(spark, root, "user_events").repartition(small_files))
    table.optimize()
    return table.read()


def table_zorder_job(spark: SparkSession, root: str) -> DataFrame:
    table = VersionedTable(spark, work_dir(spark, "events_zorder") + "/events", bounds_of=["user_id", "timestamp"])
    table.write(read_table(spark, root, "user_events"))
    table.optimize(z_order_by=["user_id", "timestamp"])
    return table.read()


def profile_batches_merge_job(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "profiles_daily")
    table = VersionedTable(spark, f"{base}/user_profiles")
    table.write(read_table(spark, root, "user_profiles"), bucket_by=["user_id"])
    merge_profile_batches(spark, table, read_table(spark, root, "profile_updates"), f"{base}/quarantine")
    return table.read()

