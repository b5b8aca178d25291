"""Writing study tables: contract checks, appends, create-once tables and versioned loads."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ContractViolation(ValueError):
    """Rows break a table's declared contract; nothing was written."""


def fail_on_violations(violations: DataFrame, table: str, sample: int = 20) -> None:
    """Raise ContractViolation listing up to ``sample`` violations when there are any."""
    found = violations.limit(sample).collect()
    if found:
        raise ContractViolation(f"{table}: {len(found)}+ contract violations, e.g. {found[:5]}")


def append_rows(df: DataFrame, target: str, columns: tuple[str, ...]) -> None:
    """Append rows in declared column order; a rerun appends the same rows again."""
    df.select(*columns).write.mode("append").parquet(target)


def create_table(df: DataFrame, target: str) -> None:
    """Write a new table; fails if the target already exists."""
    df.write.mode("errorifexists").parquet(target)


def fail_on_known_keys(df: DataFrame, existing: DataFrame, key: tuple[str, ...], target: str) -> None:
    """Raise ContractViolation when ``existing``, the target's rows, holds a key of df."""
    clash = df.join(existing.select(*key), list(key), "left_semi").limit(1).collect()
    if clash:
        raise ContractViolation(f"key {clash[0]} already present in {target}")


def write_unique_sorted(df: DataFrame, target: str, key: tuple[str, ...],
                        existing: DataFrame | None = None, mode: str = "append",
                        unique_by_construction: bool = False) -> None:
    """Write rows ordered by and unique on ``key``; a duplicate key, or one already in
    ``existing`` (the target's current rows), is an error and nothing is written.

    Callers whose rows come straight from a de-duplication on ``key`` pass
    ``unique_by_construction`` to skip the duplicate check, which would recompute the rows.
    Output files are range-partitioned and sorted on the key, so Parquet min/max statistics
    let readers skip files by time.
    """
    if not unique_by_construction:
        dupes = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
        if dupes:
            raise ContractViolation(f"duplicate key {dupes[0]} in rows to write to {target}")
    if existing is not None:
        fail_on_known_keys(df, existing, key, target)
    df.repartitionByRange(*key).sortWithinPartitions(*key).write.mode(mode).parquet(target)


class VersionedTable:
    """A table replaced atomically: each write is a complete new version folder.

    A version becomes visible only after its data job has committed and a one-row commit
    record is appended to ``<root>/_commits``; a failed or interrupted load leaves the
    previous version as the current one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/_commits")
        except Exception as err:  # no commit yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def current(self, before_batch: int | None = None) -> tuple[int, str] | None:
        """Number and folder of the latest version, or of the latest from before a stream's batch."""
        commits = self._commits()
        if commits is not None and before_batch is not None:
            commits = commits.where(F.col("batch") < before_batch)
        latest = None if commits is None else commits.agg(F.max(F.struct("version", "folder"))).first()[0]
        return None if latest is None else (latest["version"], latest["folder"])

    def current_version(self) -> int | None:
        latest = self.current()
        return None if latest is None else latest[0]

    def read(self, before_batch: int | None = None) -> DataFrame | None:
        latest = self.current(before_batch)
        return None if latest is None else self.spark.read.parquet(f"{self.root}/{latest[1]}")

    def write(self, df: DataFrame, batch: int | None = None) -> int:
        return self.write_with(lambda folder: create_table(df, folder), batch)

    def write_with(self, writer: Callable[[str], None], batch: int | None = None) -> int:
        """Commit the folder that ``writer`` fills; ``batch`` is the stream's batch it comes from."""
        current = self.current_version()
        v = 1 if current is None else current + 1
        # A folder per attempt: what a failed write left behind can't stop the next one.
        folder = f"v{v:06d}-{uuid.uuid4().hex[:12]}"
        writer(f"{self.root}/{folder}")
        (self.spark.range(1).select(F.lit(v).cast("int").alias("version"), F.lit(folder).alias("folder"),
                                    F.lit(batch).cast("long").alias("batch"))
         .write.mode("append").parquet(f"{self.root}/_commits"))
        return v
