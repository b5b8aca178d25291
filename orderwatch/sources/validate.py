"""Loading raw source files with declared types and checking their keys.

Counting rows by key tells which keys occur more than once. Rows with any other key are clean and
are copied as they are. The rest, usually few, are grouped by their full contents, which gives every
distinct row with its multiplicity; a second grouping by key tells how many distinct rows share each
key. Clean typed copies keep one copy of every row whose key is present and unambiguous;
rows with a null key or a conflicting key go to a quarantine table with their table name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.sources.staging import discard, stage
from orderwatch.sources.tables import KEYS, SOURCE_TABLES, read_table

RULES = ("read", "null_key", "repeated_row", "key_conflict")


def profile_table(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Distinct rows with multiplicity ``_n``, a null-key flag and a key-conflict flag."""
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    per_key = (distinct.where(~null_key).groupBy(*key)
               .agg(F.count(F.lit(1)).alias("_d")))
    return (distinct.join(per_key, list(key), "left")
            .withColumn("_null_key", null_key)
            .withColumn("_conflict", F.coalesce(F.col("_d") > 1, F.lit(False))))


def report_rows(name: str, profiled: DataFrame, others: int = 0) -> DataFrame:
    """The counts of a table's ``profiled`` rows; ``others`` is the number of its rows that are clean anyway."""
    agg = profiled.agg(
        (F.coalesce(F.sum("_n"), F.lit(0)) + others).alias("read"),
        F.sum(F.when(F.col("_null_key"), F.col("_n"))).alias("null_key"),
        F.sum(F.col("_n") - 1).alias("repeated_row"),
        F.sum(F.when(F.col("_conflict"), F.col("_n"))).alias("key_conflict"))
    stack = ", ".join(f"'{r}', {r}" for r in RULES)
    return agg.select(F.lit(name).alias("table_name"),
                      F.expr(f"stack({len(RULES)}, {stack}) as (rule, n_rows)")).select(
        "table_name", "rule", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def load_sources(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Validate every source table, write clean copies and the quarantine, return the report."""
    reports = []
    for name in SOURCE_TABLES:
        df = read_table(spark, root, name)
        key = list(KEYS[name])
        null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        keyed = df.where(~null_key)
        repeated = stage(keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(*key),
                         "repeated_keys", view=False)
        clean = keyed.join(repeated, key, "left_anti").select(*df.columns)
        clean.write.mode("errorifexists").parquet(f"{out}/clean/{name}")
        suspects = df.where(null_key).unionByName(keyed.join(repeated, key, "left_semi").select(*df.columns))
        profiled = stage(profile_table(suspects, KEYS[name]), "profiled_rows", view=False)
        bad = F.col("_null_key") | F.col("_conflict")
        profiled.where(~bad).select(*df.columns).write.mode("append").parquet(f"{out}/clean/{name}")
        (profiled.where(bad).select(
            F.lit(name).alias("table_name"),
            F.when(F.col("_null_key"), "null_key").otherwise("key_conflict").alias("rule"),
            F.to_json(F.struct(*df.columns)).alias("row"), F.col("_n").alias("copies"))
         .write.mode("append").parquet(f"{out}/quarantine"))
        others = spark.read.schema(df.schema).parquet(f"{out}/clean/{name}").count() - profiled.where(~bad).count()
        reports.append(spark.createDataFrame(report_rows(name, profiled, others).collect(),
                                             "table_name string, rule string, n_rows long"))
        discard(repeated, profiled)
    return reduce(DataFrame.unionByName, reports)
