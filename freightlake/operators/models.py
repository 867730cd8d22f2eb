"""Learned shipment-level predictions with Spark ML.

Both models see one row per shipment with the attributes the flow fixes at
creation: origin warehouse, destination, fragility, the quoted delivery
estimate, driver and vehicle. Categorical values are hashed into a fixed
number of features (``FeatureHasher``), so the model size does not grow
with the number of drivers or vehicles, and training runs as distributed
Spark ML jobs over that table.

* :func:`train_delay_model` learns which delivered shipments end up late
  (logistic regression) and scores every shipment.
* :func:`train_eta_model` learns the minutes from creation to delivery
  (linear regression on the log scale) and predicts it for shipments still
  in flight.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.operators.lifecycle import lead_times, shipment_state

# Late deliveries depend on the route and on fragility together, so the
# classifier sees those attributes and their pairwise combinations.
DELAY_FEATURES = ["warehouse", "destination", "is_fragile_text", "route", "warehouse_fragile", "destination_fragile"]
# Minutes to delivery also scale with the quoted estimate.
ETA_FEATURES = [*DELAY_FEATURES, "driver_id", "vehicle_id", "log_estimate", "estimate_hours"]
HASH_FEATURES = 1 << 16
TRAIN_BEFORE = dt.datetime(2026, 2, 9, tzinfo=dt.timezone.utc)


def shipment_features(events: DataFrame) -> DataFrame:
    """One row per shipment with its creation-time attributes as model inputs.

    Attributes are fixed per trip; where a shipment's events disagree the
    smallest value is taken, so the table is deterministic.
    """
    per = events.groupBy("shipment_id").agg(
        F.min("warehouse").alias("warehouse"),
        F.min("destination").alias("destination"),
        F.min("driver_id").alias("driver_id"),
        F.min("vehicle_id").alias("vehicle_id"),
        F.min(F.col("is_fragile").cast("int")).alias("_fragile"),
        F.min("estimated_delivery_minutes").alias("estimated_delivery_minutes"),
    )
    estimate = F.coalesce(F.col("estimated_delivery_minutes").cast("double"), F.lit(0.0))
    fragile = F.coalesce(F.col("_fragile").cast("string"), F.lit("unknown"))
    return per.withColumns(
        {
            "is_fragile_text": fragile,
            "route": F.concat_ws("|", "warehouse", "destination"),
            "warehouse_fragile": F.concat_ws("|", F.col("warehouse"), fragile),
            "destination_fragile": F.concat_ws("|", F.col("destination"), fragile),
            "log_estimate": F.log1p(F.greatest(estimate, F.lit(0.0))),
            "estimate_hours": estimate / 60.0,
        }
    ).drop("_fragile")


def _hasher(columns: list[str]) -> FeatureHasher:
    return FeatureHasher(inputCols=columns, outputCol="features", numFeatures=HASH_FEATURES)


@dataclass
class DelayModel:
    model: PipelineModel
    auc: float
    train_rows: int
    test_rows: int


def delay_labels(events: DataFrame) -> DataFrame:
    """Delivered shipments with a known label: the delay flag of their lead-time event."""
    return lead_times(events).where(F.col("is_delayed").isNotNull()).select(
        "shipment_id", F.col("is_delayed").cast("double").alias("label"), F.col("event_timestamp").alias("_at")
    )


def train_delay_model(events: DataFrame, model_path: str,
                      train_before: dt.datetime = TRAIN_BEFORE) -> DelayModel:
    """Fit the late-delivery classifier on shipments delivered before ``train_before``.

    The fitted model is stored at ``model_path`` and the stored copy is what
    scores, so scoring needs nothing from the training run. The area under
    the ROC curve is measured on labelled shipments delivered from
    ``train_before`` on.
    """
    features = shipment_features(events)
    # one row per delivered shipment, read by the fit, the evaluation and the counts
    labelled = delay_labels(events).join(features, "shipment_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cutoff = F.lit(train_before).cast("timestamp")
        train = labelled.where(F.col("_at") < cutoff)
        test = labelled.where(F.col("_at") >= cutoff)
        pipeline = Pipeline(stages=[_hasher(DELAY_FEATURES), LogisticRegression(maxIter=30, regParam=0.01)])
        pipeline.fit(train).write().overwrite().save(model_path)
        model = PipelineModel.load(model_path)
        scored = model.transform(test)
        auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
        return DelayModel(model, float(auc), train.count(), test.count())
    finally:
        labelled.unpersist()


def score_delay(model: PipelineModel, events: DataFrame) -> DataFrame:
    """Probability of a late delivery for every shipment."""
    scored = model.transform(shipment_features(events))
    return scored.select("shipment_id", vector_to_array("probability")[1].alias("delay_probability"))


@dataclass
class EtaModel:
    model: PipelineModel
    rmse_minutes: float


def train_eta_model(events: DataFrame, model_path: str) -> EtaModel:
    """Fit minutes-to-delivery on delivered shipments (log scale), store it at ``model_path``.

    RMSE in minutes is measured on the training set.
    """
    data = lead_times(events).select("shipment_id", F.log1p(F.col("lead_minutes").cast("double")).alias("label")).join(
        shipment_features(events), "shipment_id"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pipeline = Pipeline(stages=[_hasher(ETA_FEATURES), LinearRegression(maxIter=50, regParam=0.01)])
        pipeline.fit(data).write().overwrite().save(model_path)
        model = PipelineModel.load(model_path)
        pred = model.transform(data).withColumns(
            {"_minutes": F.expm1("prediction"), "_actual": F.expm1("label")}
        )
        rmse = RegressionEvaluator(labelCol="_actual", predictionCol="_minutes", metricName="rmse").evaluate(pred)
        return EtaModel(model, float(rmse))
    finally:
        data.unpersist()


def predict_eta(model: PipelineModel, events: DataFrame) -> DataFrame:
    """Predicted minutes from creation to delivery for shipments still in flight."""
    in_flight = shipment_state(events).where(F.col("in_flight")).select("shipment_id", "status")
    latest_elapsed = events.groupBy("shipment_id").agg(F.max("elapsed_minutes").alias("elapsed_minutes"))
    feats = shipment_features(events).join(in_flight, "shipment_id").join(latest_elapsed, "shipment_id", "left")
    pred = model.transform(feats).withColumn("predicted_minutes", F.greatest(F.expm1("prediction"), F.lit(0.0)))
    return pred.select(
        "shipment_id",
        "status",
        "elapsed_minutes",
        "estimated_delivery_minutes",
        "predicted_minutes",
        F.greatest(F.col("predicted_minutes") - F.coalesce(F.col("elapsed_minutes"), F.lit(0)), F.lit(0.0)).alias(
            "predicted_remaining_minutes"
        ),
    )
