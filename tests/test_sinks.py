import pytest
from pyspark.sql import functions as F

from orderwatch.operators.enrich import event_contract_violations
from orderwatch.sources.sinks import (
    ContractViolation, VersionedTable, create_table, fail_on_violations, write_unique_sorted,
)
from orderwatch.sources.staging import run_folder


def test_create_once(spark):
    path = run_folder(spark, "test-create") + "/t"
    create_table(spark.range(3), path)
    with pytest.raises(Exception):
        create_table(spark.range(3), path)


def test_unique_sorted_writer_rejects_duplicates_and_clashes(spark):
    path = run_folder(spark, "test-unique") + "/t"
    df = spark.range(5).withColumn("k", F.col("id") % 5)
    write_unique_sorted(df, path, ("k",))
    with pytest.raises(ContractViolation):
        write_unique_sorted(spark.range(2).withColumn("k", F.lit(9)), path, ("k",))
    with pytest.raises(ContractViolation):
        write_unique_sorted(df.limit(1), path, ("k",), existing=spark.read.parquet(path))
    assert spark.read.parquet(path).count() == 5


def test_versioned_table_keeps_last_good_version(spark):
    table = VersionedTable(spark, run_folder(spark, "test-versioned"))
    assert table.read() is None
    table.write(spark.range(3))
    bad = spark.range(3).select((F.col("id") / F.when(F.col("id") == 2, F.lit(0))).cast("long").alias("id")) \
        .select(F.assert_true(F.col("id").isNotNull()).alias("x"))
    with pytest.raises(Exception):
        table.write(bad)
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2]


def test_event_contract_reports_every_violation(spark):
    # Made-up rows: one too-long user id and one missing order kind.
    rows = spark.createDataFrame(
        [(1, "X" * 19, "Procedure Order", "Y"), (2, "U1", None, "N"), (2, "U1", None, "N")],
        "order_id long, ordering_user_id string, order_kind string, dept_match_yn string")
    got = sorted(tuple(r) for r in event_contract_violations(rows).collect())
    assert got == [(1, "Procedure Order", "ordering_user_id", "max_length"), (2, None, "order_kind", "not_null")]
    with pytest.raises(ContractViolation):
        fail_on_violations(event_contract_violations(rows), "event table")


def test_inline_contract_fails_the_write_and_commits_nothing(spark):
    from orderwatch.sources.contracts import LOG_EXTRACT, enforce_inline
    from orderwatch.sources.tables import SCHEMAS
    import datetime as dt
    from decimal import Decimal
    cols = [f.name for f in SCHEMAS["access_log"].fields][:8]
    # A made-up log row whose process id is missing.
    bad = spark.createDataFrame([(Decimal(1), None, dt.datetime(2021, 1, 1), 1, "U", "A", 1, 1)],
                                ", ".join(f"{c} {t}" for c, t in LOG_EXTRACT.types.items()))
    path = run_folder(spark, "test-inline") + "/t"
    with pytest.raises(Exception):
        enforce_inline(bad.select(*cols), LOG_EXTRACT).write.parquet(path)
    with pytest.raises(Exception):
        spark.read.parquet(path).count()
