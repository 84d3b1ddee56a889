"""Fraud alerts raised continuously as label documents arrive.

Each micro-batch is handled by the batch rule (`raise_fraud_alerts`): labels
are classified within the batch, labels already stored are skipped, alerts are
appended before labels, and alerts that already exist are skipped. A replayed
micro-batch therefore adds nothing, and a batch that failed half-way is
completed on replay. No watermark is needed: a late document still raises its
alerts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardledger.operators import cleaning
from cardledger.plans.rules import raise_fraud_alerts
from cardledger.schemas import RAW_LABEL_BATCHES


def fraud_alerts_stream(
    spark: SparkSession,
    landing_dir: str,
    labels_path: str,
    alerts_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the alert stream over Parquet label documents landing in `landing_dir`."""
    reader = spark.readStream.schema(RAW_LABEL_BATCHES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    documents = reader.parquet(landing_dir)

    def handle(batch, batch_id):
        raise_fraud_alerts(batch.sparkSession, cleaning.classify_labels(batch), labels_path, alerts_path)

    writer = documents.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
