"""A learned risk score for retract-and-reorder events, trained with Spark ML.

Each eligible order is a training row whose label says whether the detector flagged it.
Features hold only what is known when the order is placed: the order itself (hour, weekday, item
kind), where it is placed (department, hospital service), who places it (provider type, orders,
quick cancellations and events so far) and its login session so far (orders, patients). So a new
order can be scored at once. A class-weighted logistic regression is fitted on a hash-chosen
training split; every order gets a score, and the held-out split measures how well the score
ranks events.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.clock import minute_boundaries
from orderwatch.operators.sequence import totals_before
from orderwatch.sources.tables import Sources

CATEGORICAL = ("user_role", "hospital_service", "weekday", "specialty", "pos_type", "icu_yn")
#: Counts so far, used as logarithms, and the shares of the user's orders that went wrong.
USER_COUNTS = ("user_orders", "user_quick_cancels", "user_events")
SESSION_COUNTS = ("session_orders", "session_patients")
NUMERIC = ("hour", "is_med", "is_proc", "user_orders_log", "session_orders_log", "session_patients_log",
           "user_quick_share", "user_event_share")


def order_places(src: Sources) -> DataFrame:
    """(order_id, specialty, pos_type, icu_yn) of the department that each order was placed in.

    An order in both subtype tables has the medication row's department.
    """
    med = src.med_orders.select("order_id", "location_id", F.lit(0).alias("kind"))
    proc = src.proc_orders.select("order_id", "location_id", F.lit(1).alias("kind"))
    placed = (med.unionByName(proc).where(F.col("location_id").isNotNull())
              .groupBy("order_id").agg(F.min_by("location_id", "kind").alias("location_id")))
    departments = src.departments.select("location_id", "specialty", "pos_type", "icu_yn").dropDuplicates(["location_id"])
    return placed.join(departments, "location_id").drop("location_id")


def _counted(df: DataFrame, keys: list[str], at: str, **adds: int) -> DataFrame:
    """Changes at the time ``at``: by how much each row raises the counts in ``adds``."""
    return df.select(*keys, F.col(at).alias("at"), *[F.lit(n).cast("long").alias(c) for c, n in adds.items()])


def order_features(eligible: DataFrame, pairs: DataFrame, places: DataFrame, limit: int = 10) -> DataFrame:
    """One row per eligible order: its features, label and split.

    ``places`` are those of ``order_places``. A quick cancellation counts from its own time on, an
    event from the time of its reorder on; neither counts for orders placed before or just then.
    """
    user, session = ["ordering_user_id"], ["session_key"]
    quick = eligible.where(minute_boundaries("order_ts", "retract_ts") <= limit)
    by_user = (_counted(eligible, user, "order_ts", user_orders=1, user_quick_cancels=0, user_events=0)
               .unionByName(_counted(quick, user, "retract_ts", user_orders=0, user_quick_cancels=1, user_events=0))
               .unionByName(_counted(pairs, user, "reorder_ts", user_orders=0, user_quick_cancels=0, user_events=1)))
    in_session = eligible.where(F.col("session_key").isNotNull())
    patients = in_session.groupBy("session_key", "patient_id").agg(F.min("order_ts").alias("order_ts"))
    by_session = (_counted(in_session, session, "order_ts", session_orders=1, session_patients=0)
                  .unionByName(_counted(patients, session, "order_ts", session_orders=0, session_patients=1)))
    asked = eligible.withColumn("at", F.col("order_ts"))
    so_far = totals_before(by_session, in_session.select("order_id", "session_key", F.col("order_ts").alias("at")),
                           session, "at", SESSION_COUNTS).select("order_id", *SESSION_COUNTS)
    label = pairs.select("order_id", F.lit(1.0).alias("label")).distinct()
    known = (totals_before(by_user, asked, user, "at", USER_COUNTS)
             .join(so_far, "order_id", "left").join(places, "order_id", "left").join(label, "order_id", "left"))
    return known.select(
        "order_id", "ordering_user_id", "order_ts", F.coalesce("label", F.lit(0.0)).alias("label"),
        F.hour("order_ts").cast("double").alias("hour"), F.date_format("order_ts", "E").alias("weekday"),
        F.col("dispensable_med_id").isNotNull().cast("double").alias("is_med"),
        F.col("proc_id").isNotNull().cast("double").alias("is_proc"),
        *[F.coalesce(c, F.lit("(none)")).alias(c) for c in CATEGORICAL if c != "weekday"],
        *[F.log1p(F.coalesce(c, F.lit(0))).alias(f"{c}_log") for c in ("user_orders", *SESSION_COUNTS)],
        (F.col("user_quick_cancels") / (F.col("user_orders") + 10)).alias("user_quick_share"),
        (F.col("user_events") / (F.col("user_orders") + 10)).alias("user_event_share"),
        F.when(F.abs(F.xxhash64(F.lit(11), "order_id")) % 5 == 0, "test").otherwise("train").alias("split"))


def fit_and_score(features: DataFrame) -> tuple[DataFrame, float | None]:
    """Scores for every order and the held-out area under the ROC curve (None if undefined)."""
    train = features.where(F.col("split") == "train")
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = stats["n"], stats["pos"] or 0.0
    w_pos = (n - pos) / pos if pos else 1.0
    weighted = F.when(F.col("label") == 1.0, F.lit(w_pos)).otherwise(F.lit(1.0))
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                                outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[*[f"{c}_oh" for c in CATEGORICAL], *NUMERIC],
                                  outputCol="features", handleInvalid="keep"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", weightCol="w",
                                     regParam=0.01, maxIter=50))
    model = Pipeline(stages=stages).fit(train.withColumn("w", weighted))
    scored = model.transform(features.withColumn("w", F.lit(1.0)))
    scored = scored.withColumn("score", vector_to_array("probability")[1])
    auc = None
    test = scored.where(F.col("split") == "test")
    counts = test.agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n")).first()
    if counts["pos"] and counts["pos"] < counts["n"]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                            metricName="areaUnderROC").evaluate(test)
    return scored.select("order_id", "ordering_user_id", "order_ts", "split",
                         F.col("label").cast("int").alias("is_event"), "score"), auc
