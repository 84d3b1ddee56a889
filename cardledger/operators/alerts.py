"""The fraud-alert rule: one alert per newly stored label that says exactly 'Yes'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALERT_MESSAGE = "Fraudulent Transaction Detected"


def stored_labels_with_time(labels_classified: DataFrame) -> DataFrame:
    """Labels the load stores, each with the arrival time of the delivering document."""
    return labels_classified.where(F.col("reason").isNull()).select(
        "transaction_id", "fraud_label", "received_at"
    )


def fraud_alerts(new_labels: DataFrame, existing_alerts: DataFrame | None = None) -> DataFrame:
    """Alerts for new labels exactly 'Yes' that do not exist yet.

    `alert_id` is the transaction id, so it is unique (one stored label per
    id) and stable when a job is retried; `alert_time` is when the label
    arrived. No matching transaction is needed.
    """
    alerts = new_labels.where(F.col("fraud_label") == "Yes").select(
        F.col("transaction_id").alias("alert_id"),
        "transaction_id",
        F.col("received_at").cast("timestamp_ntz").alias("alert_time"),
        F.lit(ALERT_MESSAGE).alias("alert_message"),
    )
    if existing_alerts is not None:
        alerts = alerts.join(existing_alerts.select("alert_id"), "alert_id", "left_anti")
    return alerts
