"""Small hand-made source tables for golden cases (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from orderwatch.sources.tables import SCHEMAS, Sources

DAY = dt.date(2021, 3, 1)


def ts(hms: str, day: dt.date = DAY) -> dt.datetime:
    parts = [int(p) for p in hms.split(":")]
    while len(parts) < 3:
        parts.append(0)
    return dt.datetime(day.year, day.month, day.day, *parts)


def order(oid, patient, item, at, user="U1", kind="med", mode="Standard", desc="DRUG",
          creator=None, location=10, proc_item=None):
    """One order: (order_metrics row, med row or None, proc row or None)."""
    om = dict(order_id=oid, order_ts=at, patient_id=patient, encounter_id=100 + oid,
              ordering_user_id=user, ordering_provider_id="P1", order_mode=mode, order_desc=desc,
              session_key="S1")
    med = proc = None
    creator = creator if creator is not None else user
    if kind in ("med", "both"):
        med = dict(order_id=oid, medication_id=item, dispensable_med_id=item, patient_id=patient,
                   encounter_id=100 + oid, location_id=location, creator_user_id=creator,
                   authorizing_provider_id="P1")
    if kind in ("proc", "both"):
        proc = dict(order_id=oid, proc_id=proc_item if proc_item is not None else item,
                    patient_id=patient, encounter_id=100 + oid, location_id=location,
                    creator_user_id=creator, billing_provider_id=None, authorizing_provider_id="P1")
    return om, med, proc


def cancel(oid, at, line=1):
    return dict(order_id=oid, line=line, action_code=4, edit_ts=at)


def sources(spark: SparkSession, orders, edits, staff=None, patients=None,
            null_creators: tuple = ()) -> Sources:
    om = [o[0] for o in orders]
    med = [o[1] for o in orders if o[1] is not None]
    proc = [o[2] for o in orders if o[2] is not None]
    for r in med + proc:
        if r["order_id"] in null_creators:
            r["creator_user_id"] = None
    if patients is None:
        patients = sorted({o["patient_id"] for o in om})
    if staff is None:
        staff = [dict(user_id="U1", user_name="ONE, User", record_type=1, class_id=1,
                      class_name="MD", template_user_id="T1"),
                 dict(user_id="U2", user_name="TWO, User", record_type=1, class_id=1,
                      class_name="MD", template_user_id="T1"),
                 dict(user_id="T1", user_name="TEMPLATE, One", record_type=2, class_id=2,
                      class_name="TPL", template_user_id=None),
                 dict(user_id="BG1", user_name="IFACE, Bg", record_type=6, class_id=3,
                      class_name="BG", template_user_id=None)]

    def df(name, rows):
        schema = SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)

    encounters = [dict(encounter_id=100 + o["order_id"], patient_id=o["patient_id"], contact_ts=o["order_ts"],
                       enc_type_code=1, enc_type_name="Office Visit", hosp_service_code=None,
                       hosp_service_title=None) for o in om]
    return Sources(
        order_metrics=df("order_metrics", om), order_edits=df("order_edits", edits),
        med_orders=df("med_orders", med), proc_orders=df("proc_orders", proc),
        encounters=df("encounters", encounters),
        valid_patients=df("valid_patients", [dict(patient_id=p, registered_date=DAY) for p in patients]),
        staff=df("staff", staff),
        providers=df("providers", [dict(provider_id="P1", user_id="U1", provider_name="ONE",
                                        provider_type="Physician")]),
        departments=df("departments", [dict(location_id=10, dept_name="5 North", specialty="Emergency Medicine",
                                            pos_type="Hospital", icu_yn="N"),
                                       dict(location_id=11, dept_name="5 NORTH ", specialty="Critical Care",
                                            pos_type="Hospital", icu_yn="Y")]),
        procedures=df("procedures", [dict(proc_id=1, proc_name="XRAY")]),
        medications=df("medications", [dict(medication_id=1, med_name="DRUG 1 µG")]),
        access_log=df("access_log", []),
    )
