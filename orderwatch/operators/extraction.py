"""Resumable audit-log extraction driven by the interval ledger.

Intervals are pulled in batches. After a batch's rows are written, its intervals are marked
done in a new ledger version; a restart reads the ledger, pulls only pending intervals and
skips keys the extract already holds, so no row is lost or written twice. Without a ledger to
continue from, a key that the target already holds is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderwatch.operators.intervals import (
    DONE, EXTRACT_COLUMNS, LEDGER_COLUMNS, LOG_KEY, PENDING, extract_access_log, interval_ledger,
    log_rows_in_intervals, uncovered,
)
from orderwatch.sources.contracts import LOG_EXTRACT, enforce_inline
from orderwatch.sources.sinks import VersionedTable, fail_on_known_keys, write_unique_sorted
from orderwatch.sources.staging import stage


class Interrupted(RuntimeError):
    """Raised on purpose after ``stop_after`` batches, to exercise a restart."""


def _read_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    # With a schema, a folder that a failed first write left empty reads as no rows.
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def run_extraction(access_log: DataFrame, intervals: DataFrame, extract_path: str,
                   ledger_root: str, batches: int = 1, stop_after: int | None = None) -> DataFrame:
    """Extract the log rows of all pending intervals into ``extract_path``.

    The ledger under ``ledger_root`` is a versioned table; its current version decides which
    intervals still need work. Returns the full extract after the run.
    """
    spark = access_log.sparkSession
    schema = access_log.select(*EXTRACT_COLUMNS).schema
    ledger_table = VersionedTable(spark, ledger_root)
    if ledger_table.current() is None:
        held = _read_or_none(spark, extract_path, schema)
        if held is not None:
            fail_on_known_keys(extract_access_log(access_log, intervals), held, LOG_KEY, extract_path)
        ledger_table.write(interval_ledger(intervals))
    ledger = ledger_table.read()
    ledger = interval_ledger(intervals, ledger)
    pending = ledger.where(F.col("status") == PENDING).select(
        *LEDGER_COLUMNS,
        (F.abs(F.xxhash64("ordering_user_id", "log_start")) % batches).alias("_batch"))
    batch_ids = [r[0] for r in pending.select("_batch").distinct().orderBy("_batch").collect()]
    for i, b in enumerate(batch_ids):
        if stop_after is not None and i >= stop_after:
            raise Interrupted(f"stopped after {stop_after} batches")
        todo = pending.where(F.col("_batch") == b).drop("_batch")
        rows = extract_access_log(access_log, todo)
        existing = _read_or_none(spark, extract_path, schema)
        if existing is not None:
            rows = rows.join(existing.select(*LOG_KEY), list(LOG_KEY), "left_anti")
        # Rows are de-duplicated on the key and cleared of keys already written.
        rows = enforce_inline(rows, LOG_EXTRACT)
        write_unique_sorted(rows, extract_path, LOG_KEY, unique_by_construction=True)
        # Rows are written; only now are this batch's intervals marked done.
        done = ledger_table.read().where(F.col("status") == DONE).select(
            "ordering_user_id", "log_start", "log_stop", "status")
        done = done.unionByName(todo.select("ordering_user_id", "log_start", "log_stop",
                                            F.lit(DONE).alias("status")))
        ledger_table.write(interval_ledger(intervals, done))
    out = _read_or_none(spark, extract_path, schema)
    if out is None:
        out = spark.createDataFrame([], schema)
    return out.select(*EXTRACT_COLUMNS)


def extend_extract(access_log: DataFrame, intervals: DataFrame, extract_path: str, ledger_root: str) -> DataFrame:
    """Add the log rows of new ``intervals`` to a finished extract and return these rows.

    Only time that no interval of the ledger marked done covers is read from the log. The ledger then
    holds the new intervals, all done, so doing it again adds nothing.
    """
    spark = access_log.sparkSession
    ledger = VersionedTable(spark, ledger_root)
    missing = uncovered(intervals, ledger.read().where(F.col("status") == DONE))
    missing = stage(missing, "missing_log_time", view=False)
    rows = extract_access_log(access_log, missing)
    held = _read_or_none(spark, extract_path, access_log.select(*EXTRACT_COLUMNS).schema)
    if held is not None:
        # Rows are only there already if an extension stopped before it could renew the ledger.
        rows = rows.join(log_rows_in_intervals(held, missing).select(*LOG_KEY), list(LOG_KEY), "left_anti")
    added = stage(enforce_inline(rows, LOG_EXTRACT), "added_log_rows", view=False)
    write_unique_sorted(added, extract_path, LOG_KEY, unique_by_construction=True)
    valid = intervals.where(F.col("log_start") <= F.col("log_stop"))
    ledger.write(interval_ledger(intervals, valid.withColumn("status", F.lit(DONE))))
    return added.select(*EXTRACT_COLUMNS)
