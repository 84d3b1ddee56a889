"""The credit-limit rule over a stream of charge requests, in two hops.

Hop one (`first_arrivals_stream`) passes on only the earliest copy of each
request id, whatever card a replay names. Copies within a micro-batch are folded
first; then one marker per id stays in the state store for good, so a replay is
recognised however late it comes, and no request is too late to be judged. First arrivals are written
through Spark's file sink, whose commit log makes the output exactly-once.

Hop two (`credit_limit_stream`) reads that folder as a stream. Each card's
balance (integer cents) lives in Spark's state store, seeded from the card's
history on first sight and carried across micro-batches and restarts;
balances never expire because the rule ignores dates. Within a micro-batch a
card's requests are decided in (received_at, request_id) order. Many cards share
one entry of the state store, since a Python call for every card would take most of the time.
Requests without a card cannot breach anything and are spread over all entries.

Decisions for micro-batch N are written to `stream_batch=N` with dynamic
partition overwrite, and accepted requests are appended to the transactions
table skipping ids already stored, so replaying a micro-batch changes nothing.
"""

from __future__ import annotations

import sys
from typing import Iterator, Tuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from cardledger.operators.credit import fold_card
from cardledger.schemas import CHARGE_REQUESTS, MONEY, MONEY_SUM

# Functions of this module run in Python workers; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Over how many entries of the state store the cards are spread. It must stay the same for a checkpoint.
CARD_GROUPS = 1024

# Card ids and their balances, as two rows of 64-bit integers.
BALANCE_STATE_SCHEMA = "balances binary"

REQUEST_SCHEMA = (
    "request_id long, received_at timestamp_ntz, transaction_date date, client_id long, card_id long, "
    "amount decimal(18,2), use_chip string, merchant_id long, merchant_city string, merchant_state string, "
    "zip string, mcc int"
)

OUTPUT_SCHEMA = (
    "request_id long, received_at timestamp_ntz, transaction_date date, client_id long, card_id long, "
    "amount_cents long, use_chip string, merchant_id long, merchant_city string, merchant_state string, "
    "zip string, mcc int, spent_cents long, credit_limit int, accepted boolean"
)

PASS_COLUMNS = ["request_id", "received_at", "transaction_date", "client_id", "card_id", "use_chip",
                "merchant_id", "merchant_city", "merchant_state", "zip", "mcc"]

REQUEST_ORDER = ["received_at", "transaction_date", "client_id", "card_id", "amount", "use_chip",
                 "merchant_id", "merchant_city", "merchant_state", "zip", "mcc"]


REQUEST_COLUMNS = PASS_COLUMNS[:5] + ["amount"] + PASS_COLUMNS[5:]


def _first_of_each(rows: pa.Table) -> pa.Table:
    order = [(c, "ascending") for c in ("request_id", *REQUEST_ORDER)]
    rows = rows.take(pc.sort_indices(rows, sort_keys=order, null_placement="at_start")).combine_chunks()
    ids = rows["request_id"]
    new = pc.fill_null(pc.not_equal(ids[1:], ids[:-1]), True)
    return rows.filter(pa.array([True, *new.to_pylist()]))


def _earliest_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The earliest copy of every request id in a task's part of a micro-batch."""
    kept = [_first_of_each(pa.Table.from_batches([b])) for b in batches if b.num_rows]
    if kept:
        yield from _first_of_each(pa.concat_tables(kept)).select(REQUEST_COLUMNS).to_batches()


def _decide(key: Tuple, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Fold this micro-batch's charges of a group of cards over the balances carried for them."""
    frames = [p for p in pdfs if not p.empty]
    if not frames:
        return
    b = pd.concat(frames, ignore_index=True)
    b = b.sort_values(["has_card", "card", "received_at", "request_id"], kind="mergesort").reset_index(drop=True)
    stored = np.frombuffer(bytes(state.get[0]), dtype=np.int64).reshape(2, -1) if state.exists else np.empty((2, 0), dtype=np.int64)
    balances = dict(zip(*stored.tolist()))
    cards, known = b["card"].to_numpy(dtype=np.int64), b["has_card"].to_numpy(dtype=bool)
    amt = b["amount_cents"]
    amounts, present = amt.fillna(0).astype("int64").to_numpy(), amt.notna().to_numpy()
    opening, limits = b["opening_cents"].to_numpy(dtype=np.int64), b["credit_limit"].astype("Int32")
    before, accepted = np.zeros(len(b), dtype=np.int64), np.ones(len(b), dtype=bool)
    # Requests without a card come first and pass.
    first = int((~known).sum())
    cuts = [first, *(np.flatnonzero(cards[first + 1:] != cards[first:-1]) + first + 1).tolist(), len(b)] if first < len(b) else []
    for start, end in zip(cuts, cuts[1:]):
        card, limit = int(cards[start]), limits.iloc[start]
        before[start:end], accepted[start:end], balances[card] = fold_card(
            balances.get(card, int(opening[start])), None if pd.isna(limit) else int(limit) * 100, amounts[start:end], present[start:end])
    state.update((np.array([list(balances), list(balances.values())], dtype=np.int64).tobytes(),))
    out = b[PASS_COLUMNS[:4] + PASS_COLUMNS[5:]].copy()
    out["card_id"] = pd.arrays.IntegerArray(cards.copy(), ~known)
    out["amount_cents"] = amt.astype("Int64")
    out["spent_cents"] = pd.arrays.IntegerArray(before, ~known)
    out["credit_limit"] = limits
    out["accepted"] = accepted
    yield out


def store_balances(history_balances: DataFrame, path: str) -> None:
    """Write the per-card opening balances the stream seeds its state from."""
    history_balances.write.mode("errorifexists").parquet(path)


def first_arrivals_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Hop one: write the first arrival of every request id to `output_dir` (Parquet)."""
    requests = spark.readStream.schema(CHARGE_REQUESTS).parquet(landing_dir)
    copies_folded = requests.repartition("request_id").mapInArrow(_earliest_copies, REQUEST_SCHEMA)
    firsts = copies_folded.dropDuplicates(["request_id"])
    writer = firsts.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def credit_decisions_stream(firsts: DataFrame, balances: DataFrame) -> DataFrame:
    """Hop two as a streaming frame: one decision per first arrival."""
    keyed = firsts.join(balances, "card_id", "left").select(
        F.pmod(F.xxhash64(F.coalesce("card_id", "request_id")), F.lit(CARD_GROUPS)).alias("card_group"),
        F.coalesce("card_id", F.lit(0)).alias("card"), F.col("card_id").isNotNull().alias("has_card"), *PASS_COLUMNS,
        (F.col("amount") * 100).cast("bigint").alias("amount_cents"),
        (F.coalesce(F.col("opening_spent"), F.lit(0)) * 100).cast("bigint").alias("opening_cents"),
        "credit_limit",
    )
    decided = keyed.groupBy("card_group").applyInPandasWithState(
        _decide, OUTPUT_SCHEMA, BALANCE_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return decided.select(
        *PASS_COLUMNS,
        (F.col("amount_cents").cast(MONEY_SUM) / 100).cast(MONEY).alias("amount"),
        (F.col("spent_cents").cast(MONEY_SUM) / 100).cast(MONEY_SUM).alias("spent_before"),
        "credit_limit", "accepted",
    )


def credit_limit_stream(
    spark: SparkSession,
    firsts_dir: str,
    balances_path: str,
    decisions_path: str,
    transactions_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Hop two: decide first arrivals read from `firsts_dir`, write decisions, append accepted ones."""
    from cardledger.plans.layout import append_requests

    firsts = spark.readStream.schema(REQUEST_SCHEMA).parquet(firsts_dir)
    balances = spark.read.parquet(balances_path)
    decisions = credit_decisions_stream(firsts, balances)

    def sink(batch, batch_id):
        out = batch.withColumn("stream_batch", F.lit(batch_id).cast("bigint"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("stream_batch").parquet(decisions_path))
        written = batch.sparkSession.read.parquet(decisions_path).where(F.col("stream_batch") == batch_id)
        accepted = written.where(F.col("accepted")).select(*PASS_COLUMNS, "amount")
        append_requests(batch.sparkSession, accepted, transactions_path)

    writer = decisions.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


DECISION_COLUMNS = ["request_id", "card_id", "amount", "spent_before", "credit_limit", "accepted"]


def read_decisions(spark: SparkSession, decisions_path: str) -> DataFrame:
    return spark.read.parquet(decisions_path).select(*DECISION_COLUMNS)
