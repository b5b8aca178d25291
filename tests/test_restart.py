"""Restarts of writes, studies and extractions, and masks without a configured secret."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderwatch.operators.extraction import Interrupted, run_extraction
from orderwatch.plans.enrichment import MASK_SECRET_CONF, mask_secret
from orderwatch.plans.study import StudyRun
from orderwatch.sources.sinks import ContractViolation, VersionedTable
from orderwatch.sources.staging import run_folder
from orderwatch.sources.tables import SCHEMAS
from tests.builders import cancel, order, sources, ts


def test_table_can_be_written_again_after_a_failed_write(spark):
    table = VersionedTable(spark, run_folder(spark, "restart"))
    table.write(spark.range(3))
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        table.write(broken)
    assert table.read().count() == 3
    assert table.write(spark.range(7)) == 2 and table.read().count() == 7


def test_mask_secret_is_random_and_stays_for_the_session(spark):
    before = spark.conf.get(MASK_SECRET_CONF, None)
    spark.conf.unset(MASK_SECRET_CONF)
    first = mask_secret(spark)
    assert len(first) == 64 and mask_secret(spark) == first
    spark.conf.unset(MASK_SECRET_CONF)
    assert mask_secret(spark) != first
    if before:
        spark.conf.set(MASK_SECRET_CONF, before)


def study_sources(spark):
    src = sources(spark, [order(1, "A", 1, ts("10:00")), order(2, "B", 1, ts("10:05"))], [cancel(1, ts("10:03"))])
    # Made-up audit rows: two of the flagged user, one of another.
    rows = [(Decimal(i), f"P{i}", ts("09:00"), 1, user, "A", 1, 1, "W", "D", "S") for i, user in enumerate(("U1", "U1", "X"))]
    return src.replace(access_log=spark.createDataFrame(rows, SCHEMAS["access_log"]))


def test_study_run_goes_on_in_the_folder_of_a_stopped_one(spark):
    src, folder = study_sources(spark), run_folder(spark, "restart-study")
    with pytest.raises(Interrupted):
        StudyRun(spark, sources=src, folder=folder).extract(stop_after=0)
    again = StudyRun(spark, sources=src, folder=folder)
    assert sorted(r.process_id for r in again.extract().collect()) == ["P0", "P1"]
    assert again.events.count() == 1 and again.intervals.count() == 1
    assert StudyRun(spark, sources=src, folder=folder).extract().count() == 2


def test_fresh_extraction_rejects_keys_that_the_target_holds(spark):
    src, folder = study_sources(spark), run_folder(spark, "restart-extract")
    intervals = StudyRun(spark, sources=src).intervals
    run_extraction(src.access_log, intervals, f"{folder}/log", f"{folder}/ledger")
    with pytest.raises(ContractViolation, match="already present"):
        run_extraction(src.access_log, intervals, f"{folder}/log", f"{folder}/other_ledger")
    assert run_extraction(src.access_log, intervals, f"{folder}/log", f"{folder}/ledger").count() == 2
