"""Fraud-score job: train on labelled transactions, score the unlabelled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import model as fm
from cardledger.plans.storage import written_once
from cardledger.plans.tables import Tables


def fraud_risk_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Scores (transaction_id, partition_year, transaction_date, fraud_score) for
    every clean transaction without a 'Yes' or 'No' label, from a model trained
    on all labelled ones."""
    t = Tables.from_raw(spark, raw_dir)
    features = labelled_features(t)
    model = fm.train_fraud_model(features.where(F.col("label").isNotNull()))
    return fm.score(model, features.where(F.col("label").isNull()))


def labelled_features(t: Tables) -> DataFrame:
    """The features of every transaction with its label (1 fraud, 0 none, NULL unknown), cleaned and joined once.

    Training passes over its rows many times, so they are stored.
    """
    features = fm.fraud_features(t.whole_transactions, t.cards, t.users)
    return written_once(fm.labelled_examples(features, t.fraud_labels, "left"), "fraud-features")
