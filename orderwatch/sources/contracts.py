"""Declared contracts of the study tables: column types, maximum lengths and NOT NULL.

Parquet accepts a null in a column declared NOT NULL and a cast to a short string type checks
nothing, so the contracts are checked explicitly: ``violations`` lists every broken rule in one
pass, and ``enforce`` casts to the declared types and fails when any rule is broken.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.sources.sinks import ContractViolation


@dataclass(frozen=True)
class TableContract:
    name: str
    types: dict[str, str]
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    default_max_length: int | None = None
    row_id: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    def length_limit(self, column: str) -> int | None:
        if self.types[column] != "string":
            return None
        return self.max_length.get(column, self.default_max_length)


def violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """(row id columns..., column_name, rule) for every broken rule, identical ones once.

    Only the contract's columns present in df are checked.
    """
    present = set(df.columns)
    checks = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("rule")))
              for c in contract.not_null if c in present]
    for c in (c for c in contract.columns if c in present):
        limit = contract.length_limit(c)
        if limit is not None:
            checks.append(F.when(F.length(c) > limit, F.struct(F.lit(c).alias("column_name"),
                                                               F.lit("max_length").alias("rule"))))
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    ids = list(contract.row_id)
    return (df.select(*ids, F.explode(broken).alias("v"))
            .select(*ids, "v.column_name", "v.rule").distinct())


def enforce(df: DataFrame, contract: TableContract) -> DataFrame:
    """df cast to the declared types in declared order; raises when any rule is broken."""
    typed = df.select(*[F.col(c).cast(t).alias(c) for c, t in contract.types.items()])
    found = violations(typed, contract).limit(20).collect()
    if found:
        raise ContractViolation(f"{contract.name}: contract violations, e.g. {found[:5]}")
    return typed


def enforce_inline(df: DataFrame, contract: TableContract) -> DataFrame:
    """df cast to the declared types, with every rule checked inside the writing job itself.

    A broken rule raises an error in the task that meets it, so the write fails and nothing is
    committed, without a separate pass over the data.
    """
    cols = []
    for c, t in contract.types.items():
        value = F.col(c).cast(t)
        bad = F.lit(False)
        if c in contract.not_null:
            bad = bad | value.isNull()
        limit = contract.length_limit(c)
        if limit is not None:
            bad = bad | F.coalesce(F.length(value) > limit, F.lit(False))
        if c in contract.not_null or limit is not None:
            value = F.when(bad, F.raise_error(F.lit(f"{contract.name}: column {c} breaks its contract"))
                           ).otherwise(value)
        cols.append(value.alias(c))
    return df.select(*cols)


EVENT_TABLE = TableContract(
    name="event table",
    types={
        "order_id": "bigint", "order_encounter_type": "string", "ordering_user_id": "string",
        "patient_id": "string", "encounter_id": "bigint", "order_ts": "timestamp_ntz",
        "retract_ts": "timestamp_ntz", "retract_period": "int", "reorder_id": "bigint",
        "reorder_encounter_type": "string", "reorder_ts": "timestamp_ntz", "reorder_period": "int",
        "user_role": "string", "user_class": "string", "default_template": "string",
        "provider_type": "string", "hospital_service": "string", "session_key": "string",
        "order_kind": "string", "week_begin": "timestamp_ntz", "week_begin_str": "string",
        "day_of_week": "string", "log_window_start": "timestamp_ntz",
        "log_window_stop": "timestamp_ntz", "order_dept_name": "string",
        "order_dept_specialty": "string", "order_pos_type": "string", "reorder_dept_name": "string",
        "reorder_dept_specialty": "string", "reorder_pos_type": "string", "dept_match_yn": "string",
    },
    not_null=("order_id", "order_kind", "dept_match_yn"),
    max_length={"ordering_user_id": 18, "patient_id": 18, "user_role": 66, "provider_type": 66,
                "user_class": 80, "default_template": 160, "order_kind": 16,
                "week_begin_str": 10, "day_of_week": 18, "dept_match_yn": 1},
    default_max_length=254,
    row_id=("order_id", "order_kind"),
)

INTERVAL_LEDGER = TableContract(
    name="interval ledger",
    types={"interval_id": "bigint", "ordering_user_id": "string", "log_ord": "bigint",
           "log_start": "timestamp_ntz", "log_stop": "timestamp_ntz", "status": "int",
           "error_number": "int", "error_message": "string"},
    not_null=("status",),
    max_length={"ordering_user_id": 18},
    row_id=("interval_id",),
)

LOG_EXTRACT = TableContract(
    name="access log extract",
    types={"access_instant": "decimal(16,6)", "process_id": "string", "access_ts": "timestamp_ntz",
           "metric_id": "bigint", "user_id": "string", "patient_id": "string",
           "encounter_id": "bigint", "action_code": "int"},
    not_null=("access_instant", "process_id", "access_ts"),
    max_length={"process_id": 254, "user_id": 18, "patient_id": 18},
    row_id=("access_ts", "process_id", "access_instant"),
)
