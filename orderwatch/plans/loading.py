"""Source loading job: typed, validated copies of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwatch.sources.staging import run_folder
from orderwatch.sources.validate import load_sources


def load_order_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per table and rule, the rows read, with null keys, repeated and with conflicting keys."""
    return load_sources(spark, root, run_folder(spark, "sources"))


def _load_report_sql() -> str:
    from orderwatch.sources.tables import KEYS, SCHEMAS
    parts = []
    for name, schema in SCHEMAS.items():
        cols = ", ".join(schema.fieldNames())
        key = KEYS[name]
        null_key = " OR ".join(f"{k} IS NULL" for k in key)
        keys = ", ".join(key)
        parts.append(f"""
SELECT '{name}' AS table_name, r.rule, r.n_rows FROM (
  WITH d AS (SELECT {cols}, count(*) AS n FROM {name} GROUP BY ALL),
  k AS (SELECT {keys}, count(*) AS c FROM d WHERE NOT ({null_key}) GROUP BY ALL)
  SELECT 'read' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows FROM d
  UNION ALL SELECT 'null_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM d WHERE {null_key}
  UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM d
  UNION ALL SELECT 'key_conflict', CAST(coalesce(sum(n), 0) AS BIGINT) FROM d
    JOIN k USING ({keys}) WHERE k.c > 1) r""")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) for the loading report, over the raw tables as views.
LOAD_ORDER_SOURCES_SQL = _load_report_sql()
