"""Declared schemas of the twelve source tables and a loader for them.

Each table is one Parquet dataset named ``<root>/<table>.parquet``. Reading with a declared
schema makes a type change in the files fail loudly instead of flowing into joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "order_metrics": _schema(
        ("order_id", L), ("order_ts", TS), ("patient_id", S), ("encounter_id", L),
        ("ordering_user_id", S), ("ordering_provider_id", S), ("order_mode", S),
        ("order_desc", S), ("session_key", S)),
    "order_edits": _schema(("order_id", L), ("line", I), ("action_code", I), ("edit_ts", TS)),
    "med_orders": _schema(
        ("order_id", L), ("medication_id", L), ("dispensable_med_id", L), ("patient_id", S),
        ("encounter_id", L), ("location_id", L), ("creator_user_id", S),
        ("authorizing_provider_id", S)),
    "proc_orders": _schema(
        ("order_id", L), ("proc_id", L), ("patient_id", S), ("encounter_id", L),
        ("location_id", L), ("creator_user_id", S), ("billing_provider_id", S),
        ("authorizing_provider_id", S)),
    "encounters": _schema(
        ("encounter_id", L), ("patient_id", S), ("contact_ts", TS), ("enc_type_code", I),
        ("enc_type_name", S), ("hosp_service_code", I), ("hosp_service_title", S)),
    "valid_patients": _schema(("patient_id", S), ("registered_date", DateType())),
    "staff": _schema(
        ("user_id", S), ("user_name", S), ("record_type", I), ("class_id", I),
        ("class_name", S), ("template_user_id", S)),
    "providers": _schema(
        ("provider_id", S), ("user_id", S), ("provider_name", S), ("provider_type", S)),
    "departments": _schema(
        ("location_id", L), ("dept_name", S), ("specialty", S), ("pos_type", S), ("icu_yn", S)),
    "procedures": _schema(("proc_id", L), ("proc_name", S)),
    "medications": _schema(("medication_id", L), ("med_name", S)),
    "access_log": _schema(
        ("access_instant", DecimalType(16, 6)), ("process_id", S), ("access_ts", TS),
        ("metric_id", L), ("user_id", S), ("patient_id", S), ("encounter_id", L),
        ("action_code", I), ("workstation_id", S), ("deployment_id", S),
        ("audit_session_id", S)),
}

SOURCE_TABLES = tuple(SCHEMAS)

#: Deliveries of order data to the live detector: which order and edit line arrived with which load.
FEED_SCHEMA = _schema(("order_id", L), ("line", I), ("loaded_ts", TS))

# Row key of each table: the first column, except edits (order, line) and the audit log.
KEYS: dict[str, tuple[str, ...]] = {name: (schema.fieldNames()[0],) for name, schema in SCHEMAS.items()}
KEYS["order_edits"] = ("order_id", "line")
KEYS["access_log"] = ("access_ts", "process_id", "access_instant")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class Sources:
    """The source tables of one study, as lazy DataFrames."""

    order_metrics: DataFrame
    order_edits: DataFrame
    med_orders: DataFrame
    proc_orders: DataFrame
    encounters: DataFrame
    valid_patients: DataFrame
    staff: DataFrame
    providers: DataFrame
    departments: DataFrame
    procedures: DataFrame
    medications: DataFrame
    access_log: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Sources":
        return cls(**{name: read_table(spark, root, name) for name in SOURCE_TABLES})

    def replace(self, **tables: DataFrame) -> "Sources":
        values = {name: getattr(self, name) for name in SOURCE_TABLES}
        values.update(tables)
        return Sources(**values)
