"""Model jobs: train on the clean table, store the model, return predictions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from freightlake.operators import models
from freightlake.sources.tables import new_run_folder, source_table

log = logging.getLogger(__name__)


def _metrics(spark: SparkSession, path: str, **values: float) -> None:
    rows = [(k, float(v)) for k, v in values.items()]
    spark.createDataFrame(rows, "metric string, value double").write.mode("overwrite").parquet(path)


def delay_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the late-delivery model, store it with its held-out AUC, score every shipment."""
    run = new_run_folder(spark, "delay-model")
    events = source_table(spark, folder, "silver_shipments")
    fitted = models.train_delay_model(events, f"{run}/model")
    _metrics(spark, f"{run}/metrics", held_out_auc=fitted.auc, train_rows=fitted.train_rows,
             test_rows=fitted.test_rows)
    log.info("delay model: held-out AUC %.4f on %d shipments", fitted.auc, fitted.test_rows)
    return models.score_delay(fitted.model, events)


def eta_minutes_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the minutes-to-delivery model, store it, predict for shipments in flight."""
    run = new_run_folder(spark, "eta-model")
    events = source_table(spark, folder, "silver_shipments")
    fitted = models.train_eta_model(events, f"{run}/model")
    _metrics(spark, f"{run}/metrics", train_rmse_minutes=fitted.rmse_minutes)
    return models.predict_eta(fitted.model, events)
