"""Enrichment of detected pairs: reviewer preview, order-kind details and event rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.config import StudyConfig
from orderwatch.functions.clock import add_days, add_hours, at_instant, day_name, week_begin
from orderwatch.functions.text import same_text, texts_equal
from orderwatch.operators.detect import PAIR_COLUMNS
from orderwatch.operators.lookups import restrict_to_keys
from orderwatch.sources.tables import Sources

DETAIL_COLUMNS = (
    *PAIR_COLUMNS, "patient_id", "encounter_id", "order_kind", "location_id", "creator_user_id",
    "billing_provider_id", "authorizing_provider_id", "department_name", "icu_yn", "specialty",
    "reorder_location_id", "reorder_encounter_id",
)

EVENT_COLUMNS = (
    "order_id", "order_encounter_type", "ordering_user_id", "patient_id", "encounter_id",
    "order_ts", "retract_ts", "retract_period", "reorder_id", "reorder_encounter_type",
    "reorder_ts", "reorder_period", "user_role", "user_class", "default_template",
    "provider_type", "hospital_service", "session_key", "order_kind", "week_begin",
    "week_begin_str", "day_of_week", "log_window_start", "log_window_stop", "order_dept_name",
    "order_dept_specialty", "order_pos_type", "reorder_dept_name", "reorder_dept_specialty",
    "reorder_pos_type", "dept_match_yn",
)


def _encounter_types(src: Sources, keys: DataFrame, *key_cols: str) -> DataFrame:
    """Encounter type lookup restricted to the encounters the keys mention."""
    ids = keys.select(F.explode(F.array(*[F.col(c) for c in key_cols])).alias("encounter_id"))
    return restrict_to_keys(src.encounters, "encounter_id", ids, "encounter_id").select(
        "encounter_id", "enc_type_code", "enc_type_name")


def rar_preview(pairs: DataFrame, src: Sources) -> DataFrame:
    """Each pair labelled with encounter type, order type, order name and department."""
    proc = restrict_to_keys(src.proc_orders, "order_id", pairs, "order_id").select(
        "order_id", F.lit(True).alias("_is_proc"), F.col("proc_id").alias("_proc_id"),
        F.col("encounter_id").alias("_p_enc"), F.col("location_id").alias("_p_loc"))
    med = restrict_to_keys(src.med_orders, "order_id", pairs, "order_id").select(
        "order_id", F.lit(True).alias("_is_med"), F.col("medication_id").alias("_med_id"),
        F.col("encounter_id").alias("_m_enc"), F.col("location_id").alias("_m_loc"))
    df = pairs.join(proc, "order_id", "left").join(med, "order_id", "left")
    enc = _encounter_types(src, df, "_p_enc", "_m_enc")
    pe = enc.select(F.col("encounter_id").alias("_p_enc"), F.col("enc_type_code").alias("_pe_code"), F.col("enc_type_name").alias("_pe_name"))
    me = enc.select(F.col("encounter_id").alias("_m_enc"),
                    F.col("enc_type_code").alias("_me_code"), F.col("enc_type_name").alias("_me_name"))
    procs = src.procedures.select(F.col("proc_id").alias("_proc_id"), "proc_name")
    meds = src.medications.select(F.col("medication_id").alias("_med_id"), "med_name")
    pdep = src.departments.select(F.col("location_id").alias("_p_loc"), F.col("dept_name").alias("_p_dept"))
    mdep = src.departments.select(F.col("location_id").alias("_m_loc"), F.col("dept_name").alias("_m_dept"))
    df = (df.join(pe, "_p_enc", "left").join(me, "_m_enc", "left")
          .join(procs, "_proc_id", "left").join(meds, "_med_id", "left")
          .join(pdep, "_p_loc", "left").join(mdep, "_m_loc", "left"))
    # Each column on its own: where the procedure side has no value, the medication side's counts.
    return df.select(
        *PAIR_COLUMNS,
        F.coalesce("_pe_code", "_me_code").alias("encounter_type_code"),
        F.coalesce("_pe_name", "_me_name").alias("encounter_type"),
        F.when(F.col("_is_proc"), "Procedure").when(F.col("_is_med"), "Medication")
        .otherwise("???").alias("order_type"),
        F.coalesce("proc_name", "med_name").alias("order_name"),
        F.coalesce("_p_dept", "_m_dept").alias("patient_contact_dept"),
    )


def with_context(pairs: DataFrame, src: Sources, order_columns: tuple[str, ...] = (), user_columns: tuple[str, ...] = (),
                 as_of: dt.datetime | None = None) -> DataFrame:
    """Pairs with further columns of their order and of their ordering user, and the time of detection.

    ``order_columns`` and ``user_columns`` name any columns of order_metrics and staff; values are as
    stored, null where the row is missing. ``detected_at`` is ``as_of`` or the wall-clock time now.
    """
    orders = restrict_to_keys(src.order_metrics, "order_id", pairs, "order_id").select("order_id", *order_columns)
    users = src.staff.select(F.col("user_id").alias("_user"), *user_columns)
    return (pairs.join(orders.dropDuplicates(["order_id"]), "order_id", "left")
            .join(users.dropDuplicates(["_user"]), F.col("ordering_user_id") == F.col("_user"), "left")
            .select(*pairs.columns, *order_columns, *user_columns, at_instant(as_of or dt.datetime.now()).alias("detected_at")))


def _kind_details(pairs: DataFrame, subtype: DataFrame, departments: DataFrame, kind: str,
                  billing: bool) -> DataFrame:
    order = subtype.select(
        "order_id", "patient_id", "encounter_id", "location_id", "creator_user_id",
        (F.col("billing_provider_id") if billing else F.lit(None).cast("string")).alias("billing_provider_id"),
        "authorizing_provider_id")
    reorder = subtype.select(F.col("order_id").alias("reorder_id"),
                             F.col("location_id").alias("reorder_location_id"),
                             F.col("encounter_id").alias("reorder_encounter_id"))
    dept = departments.select("location_id", F.col("dept_name").alias("department_name"),
                              "icu_yn", "specialty")
    return (pairs.join(order, "order_id", "inner")
            .join(dept, "location_id", "inner")
            .join(reorder, "reorder_id", "inner")
            .withColumn("order_kind", F.lit(kind))
            .select(*DETAIL_COLUMNS))


def rar_details(pairs: DataFrame, src: Sources) -> DataFrame:
    """Procedure and medication details of each pair; pairs missing a match are dropped.

    An order in both subtype tables gives one row of each kind; identical rows appear once.
    """
    ids = pairs.select("order_id").unionByName(pairs.select(F.col("reorder_id").alias("order_id")))
    proc = restrict_to_keys(src.proc_orders, "order_id", ids, "order_id")
    med = restrict_to_keys(src.med_orders, "order_id", ids, "order_id")
    return (_kind_details(pairs, proc, src.departments, "Procedure Order", True)
            .unionByName(_kind_details(pairs, med, src.departments, "Medication Order", False))
            .distinct())


def department_type(details: DataFrame) -> DataFrame:
    """'ED' for emergency medicine, else 'ICU' when flagged, else '???'."""
    return details.select(
        "order_id", "order_kind", "specialty", "icu_yn",
        F.when(F.coalesce(same_text("specialty", "Emergency Medicine"), F.lit(False)), "ED")
        .when(F.coalesce(F.col("icu_yn") == "Y", F.lit(False)), "ICU")
        .otherwise("???").alias("department_type"))


def event_user_facts(details: DataFrame, staff: DataFrame) -> DataFrame:
    """Staff attributes of each detail row's ordering user (nulls when not in staff)."""
    facts = staff.select(F.col("user_id").alias("ordering_user_id"), "user_name", "record_type",
                         "class_id", "class_name", "template_user_id")
    return details.join(facts, "ordering_user_id", "left").select(
        "order_id", "order_kind", "ordering_user_id", "user_name", "record_type", "class_id",
        "class_name", "template_user_id")


def event_rows(details: DataFrame, src: Sources, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """The 31 event columns of each detail row, in declared order.

    Creator attributes come from staff (class, and the name of the creator's default template
    user) and from every provider record of the creator, so a creator with two provider
    records yields two event rows.
    """
    enc = _encounter_types(src, details, "encounter_id", "reorder_encounter_id")
    oenc = enc.select("encounter_id", F.col("enc_type_name").alias("order_encounter_type"))
    renc = enc.select(F.col("encounter_id").alias("reorder_encounter_id"),
                      F.col("enc_type_name").alias("reorder_encounter_type"))
    creator = src.staff.select(F.col("user_id").alias("creator_user_id"),
                               F.col("class_name").alias("user_class"), "template_user_id")
    template = src.staff.select(F.col("user_id").alias("template_user_id"),
                                F.col("user_name").alias("default_template"))
    ptype = src.providers.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("creator_user_id"), "provider_type")
    dept = src.departments
    odept = dept.select("location_id", F.col("dept_name").alias("order_dept_name"),
                        F.col("specialty").alias("order_dept_specialty"),
                        F.col("pos_type").alias("order_pos_type"))
    rdept = dept.select(F.col("location_id").alias("reorder_location_id"),
                        F.col("dept_name").alias("reorder_dept_name"),
                        F.col("specialty").alias("reorder_dept_specialty"),
                        F.col("pos_type").alias("reorder_pos_type"))
    df = (details
          .join(oenc, "encounter_id", "left").join(renc, "reorder_encounter_id", "left")
          .join(creator, "creator_user_id", "left").join(template, "template_user_id", "left")
          .join(ptype, "creator_user_id", "left")
          .join(odept, "location_id", "left").join(rdept, "reorder_location_id", "left"))
    wb = week_begin("order_ts")
    df = df.withColumns({
        "week_begin": wb.cast("timestamp_ntz"),
        "week_begin_str": F.date_format(wb, "yyyy-MM-dd"),
        "day_of_week": day_name("order_ts"),
        "log_window_start": add_days("reorder_ts", -cfg.log_days_before),
        "log_window_stop": add_hours("reorder_ts", cfg.log_hours_after),
        "dept_match_yn": F.when(F.coalesce(texts_equal("order_dept_name", "reorder_dept_name"),
                                           F.lit(False)), "Y").otherwise("N"),
    })
    return df.select(*EVENT_COLUMNS)


def event_contract_violations(events: DataFrame) -> DataFrame:
    """One row per (row, column, rule) the event table's contract forbids."""
    from orderwatch.sources.contracts import EVENT_TABLE, violations
    return violations(events, EVENT_TABLE)
