"""One study over a folder of source tables: staged cohort, pairs and downstream results.

Results that several steps read (the eligible cohort, the detected pairs, the detail rows) are
staged once in the shared checkpoint folder, so each later step reads files instead of
re-running the detector, and an executor lost later never forces a recomputation.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderwatch.config import StudyConfig
from orderwatch.operators import cohort, detect
from orderwatch.sources.staging import stage
from orderwatch.sources.tables import Sources


class Study:
    """Lazily built, staged intermediate results of one study run."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 cfg: StudyConfig = StudyConfig(), sources: Sources | None = None):
        self.spark = spark
        self.cfg = cfg
        self.src = sources if sources is not None else Sources.load(spark, root)

    @cached_property
    def eligible(self) -> DataFrame:
        return stage(cohort.eligible_orders(self.src, self.cfg), "eligible_orders")

    @cached_property
    def scored(self) -> DataFrame:
        """Limit-free candidates; any pair of limits selects its events from them."""
        return stage(detect.scored_candidates(self.eligible, self.cfg), "rar_candidates")

    @cached_property
    def pairs(self) -> DataFrame:
        """Detected pairs, staged once for every later step that reads them."""
        # Reuse staged candidates when a limit grid already needed them.
        if "scored" in self.__dict__:
            scored = self.scored
        else:
            scored = detect.scored_candidates(self.eligible, self.cfg)
        return stage(detect.match_pairs(scored, self.cfg.retract_limit, self.cfg.reorder_limit),
                     "rar_pairs")


class StudyRun(Study):
    """A study that also writes its tables (event table, intervals, ledger, log extract)
    under one run folder, by default a fresh one in the shared checkpoint folder.

    A new run on the folder of a stopped one reuses the tables that were finished and goes on
    from the ledger.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 cfg: StudyConfig = StudyConfig(), sources: Sources | None = None,
                 folder: str | None = None):
        super().__init__(spark, root, cfg, sources)
        self._folder = folder

    @cached_property
    def folder(self) -> str:
        from orderwatch.sources.staging import run_folder
        return self._folder or run_folder(self.spark, "study")

    @cached_property
    def details(self) -> DataFrame:
        from orderwatch.operators.enrich import rar_details
        return stage(rar_details(self.pairs, self.src), "rar_details")

    def event_rows(self) -> DataFrame:
        from orderwatch.operators.enrich import event_rows
        return event_rows(self.details, self.src, self.cfg)

    @cached_property
    def events(self) -> DataFrame:
        """The event table: this run's rows, checked against the contract and appended once."""
        from orderwatch.operators.enrich import EVENT_COLUMNS
        from orderwatch.sources.contracts import EVENT_TABLE, enforce
        from orderwatch.sources.sinks import VersionedTable, append_rows
        table = VersionedTable(self.spark, f"{self.folder}/event_table")
        if table.current() is None:
            rows = enforce(stage(self.event_rows(), "rar_event_rows"), EVENT_TABLE)
            table.write_with(lambda path: append_rows(rows, path, EVENT_COLUMNS))
        return table.read().select(*EVENT_COLUMNS)

    @cached_property
    def intervals(self) -> DataFrame:
        """Merged review intervals, written once as the interval table."""
        from orderwatch.operators.intervals import merge_log_intervals
        from orderwatch.sources.sinks import VersionedTable
        table = VersionedTable(self.spark, f"{self.folder}/log_intervals")
        if table.current() is None:
            table.write(merge_log_intervals(self.events))
        return table.read()

    @property
    def extract_path(self) -> str:
        return f"{self.folder}/access_log_extract"

    @property
    def ledger_root(self) -> str:
        return f"{self.folder}/interval_ledger"

    def extract(self, batches: int = 1, stop_after: int | None = None) -> DataFrame:
        from orderwatch.operators.extraction import run_extraction
        return run_extraction(self.src.access_log, self.intervals, self.extract_path,
                              self.ledger_root, batches=batches, stop_after=stop_after)

    def extend(self, cfg: StudyConfig) -> DataFrame:
        """Take the finished study on to the range of ``cfg``; returns the log rows that this adds.

        Events that the event table doesn't hold yet are added to it, and the review intervals are
        merged anew from all events. Only log time that no finished interval covers is read. Should an
        extension stop half-way, extending again completes it; after that it adds nothing.
        """
        from orderwatch.operators.extraction import extend_extract
        from orderwatch.operators.intervals import merge_log_intervals
        from orderwatch.plans.enrichment import load_events_once
        from orderwatch.sources.contracts import EVENT_TABLE, enforce
        from orderwatch.sources.sinks import VersionedTable
        rows = StudyRun(self.spark, cfg=cfg, sources=self.src).event_rows()
        rows = enforce(stage(rows, "rar_event_rows", view=False), EVENT_TABLE)
        events = load_events_once(VersionedTable(self.spark, f"{self.folder}/event_table"), rows)
        table = VersionedTable(self.spark, f"{self.folder}/log_intervals")
        table.write(merge_log_intervals(events))
        for name in ("events", "intervals"):
            self.__dict__.pop(name, None)
        self.cfg = cfg
        return extend_extract(self.src.access_log, table.read(), self.extract_path, self.ledger_root)
