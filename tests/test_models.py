"""Model jobs: held-out quality and repeatable scores."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from freightlake.operators import models


def test_delay_model_held_out_auc_and_repeatable(spark, data_dir):
    events = spark.read.parquet(f"{data_dir}/sf0.01/silver_shipments.parquet")
    first = models.train_delay_model(events, tempfile.mkdtemp(prefix="run-") + "/m")
    assert first.test_rows > 0 and first.train_rows > 0
    assert first.auc >= 0.70
    second = models.train_delay_model(events, tempfile.mkdtemp(prefix="run-") + "/m")
    a = {r["shipment_id"]: r["delay_probability"] for r in models.score_delay(first.model, events).collect()}
    b = {r["shipment_id"]: r["delay_probability"] for r in models.score_delay(second.model, events).collect()}
    assert a.keys() == {r["shipment_id"] for r in events.select("shipment_id").distinct().collect()}
    assert all(0.0 <= p <= 1.0 for p in a.values())
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_eta_predictions_cover_in_flight_shipments(spark, data_dir):
    from freightlake.operators.lifecycle import shipment_state

    events = spark.read.parquet(f"{data_dir}/sf0.01/silver_shipments.parquet")
    fitted = models.train_eta_model(events, tempfile.mkdtemp(prefix="run-") + "/m")
    pred = models.predict_eta(fitted.model, events)
    in_flight = shipment_state(events).where("in_flight").select("shipment_id")
    assert sorted(pred.select("shipment_id").collect()) == sorted(in_flight.collect())
    assert pred.where(F.col("predicted_minutes") < 0).count() == 0
