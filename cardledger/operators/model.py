"""A fraud score learned from stored labels with Spark ML.

Features come from the transaction (amount, refund, how the card was used,
online or abroad, category code) and from the card and customer (type, brand,
chip, dark-web flag, limit, credit score, income). A class-weighted logistic
regression is trained on labelled transactions; training and scoring are
distributed, and only the category vocabularies reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.plans.storage import new_run_dir

CATEGORICAL = ["use_chip", "mcc_code", "card_type", "card_brand", "has_chip", "card_on_dark_web"]
NUMERIC = ["amount_value", "log_amount", "is_refund", "is_online", "is_abroad", "credit_limit_value",
           "credit_score_value", "income_value", "amount_to_limit"]


def fraud_features(tx: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    c = cards.select(F.col("id").alias("card_id"), "card_type", "card_brand", "has_chip",
                     "card_on_dark_web", "credit_limit")
    u = users.select(F.col("id").alias("client_id"), "credit_score", "yearly_income")
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    limit = F.coalesce(F.col("credit_limit").cast("double"), F.lit(0.0))
    state = F.col("merchant_state")
    return (
        tx.join(c, "card_id", "left")
        .join(u, "client_id", "left")
        .select(
            "transaction_id", "partition_year", "transaction_date",
            F.coalesce("use_chip", F.lit("unknown")).alias("use_chip"),
            F.coalesce(F.col("mcc").cast("string"), F.lit("unknown")).alias("mcc_code"),
            F.coalesce("card_type", F.lit("unknown")).alias("card_type"),
            F.coalesce("card_brand", F.lit("unknown")).alias("card_brand"),
            F.coalesce("has_chip", F.lit("unknown")).alias("has_chip"),
            F.coalesce("card_on_dark_web", F.lit("unknown")).alias("card_on_dark_web"),
            amount.alias("amount_value"),
            F.log1p(F.abs(amount)).alias("log_amount"),
            (amount < 0).cast("double").alias("is_refund"),
            F.col("merchant_city").eqNullSafe("ONLINE").cast("double").alias("is_online"),
            ((F.length(state) > 2) & (state != "No State")).cast("double").alias("is_abroad"),
            limit.alias("credit_limit_value"),
            F.coalesce(F.col("credit_score").cast("double"), F.lit(0.0)).alias("credit_score_value"),
            F.coalesce(F.col("yearly_income").cast("double"), F.lit(0.0)).alias("income_value"),
            F.when(limit > 0, amount / limit).otherwise(F.lit(0.0)).alias("amount_to_limit"),
        )
    )


def labelled_examples(features: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    lab = labels.where(F.col("fraud_label").isin("Yes", "No")).select(
        "transaction_id", (F.col("fraud_label") == "Yes").cast("double").alias("label")
    )
    return features.join(lab, "transaction_id", how)


def holdout_flag(test_share: float = 0.2):
    """Deterministic train/test split by a hash of the transaction id."""
    return (F.abs(F.xxhash64("transaction_id")) % 1000) < int(test_share * 1000)


def train_fraud_model(examples: DataFrame, max_iter: int = 50) -> PipelineModel:
    """Fit the feature pipeline and a class-weighted logistic regression.

    The model is stored and read back, which leaves its training summary behind. The summary holds on to the
    session, and once that has observed a frame, Spark can no longer send the model to tasks.
    """
    stats = examples.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    n, pos = float(stats["n"] or 0), float(stats["pos"] or 0)
    w_pos = n / (2.0 * pos) if pos else 1.0
    w_neg = n / (2.0 * (n - pos)) if n > pos else 1.0
    weighted = examples.withColumn("weight", F.when(F.col("label") == 1.0, w_pos).otherwise(w_neg))
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            maxIter=max_iter, regParam=0.01, standardization=True)
    path = new_run_dir(examples.sparkSession, "fraud-model")
    Pipeline(stages=[indexer, encoder, assembler, lr]).fit(weighted).save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("transaction_id", "partition_year", "transaction_date",
                         vector_to_array("probability")[1].alias("fraud_score"))


def holdout_auc(model: PipelineModel, test: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(model.transform(test))
