"""Source tables with declared schemas, staging of intermediate results, and sinks."""

from orderwatch.sources.tables import SCHEMAS, SOURCE_TABLES, Sources, read_table
from orderwatch.sources.staging import run_folder, shared_folder, stage

__all__ = ["SCHEMAS", "SOURCE_TABLES", "Sources", "read_table", "run_folder", "shared_folder", "stage"]
