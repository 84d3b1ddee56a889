"""Cleaning of the raw exports into the five typed tables.

Each `classify_*` function returns one row per distinct input unit (a raw row,
or a key-value entry of a JSON document) with a `reason` column: NULL when the
unit is loaded, otherwise why it was rejected or superseded. Raw rows carry
`n_copies`, the number of exact copies folded into that row. The `clean_*`
functions keep the loaded units in table layout. Quarantine, the cleaning audit
and the load counts all derive from the same classification, so they agree by
construction.

Rejection reasons, in the order a unit is tested:
bad_key, bad_date, date_before_2010, bad_amount, bad_money, bad_month,
null_card_number, repeated_card_number, repeated_key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import (
    decimal_money,
    integer_key,
    is_decimal_money,
    is_month_text,
    is_timestamp_text,
    is_whole_money,
    month_start,
    partition_year,
    row_digests,
    timestamp_text_date,
    whole_money,
)
from cardledger.schemas import FIRST_PARTITION_YEAR, TABLE_SCHEMAS
from cardledger.sources.documents import code_entries, label_entries

REASONS = [
    "bad_key",
    "bad_date",
    "date_before_2010",
    "bad_amount",
    "bad_money",
    "bad_month",
    "null_card_number",
    "repeated_card_number",
    "repeated_key",
]

# Reasons that mark a superseded occurrence rather than a rejection when
# counting what a load did.
REPEAT_REASONS = {
    "users": set(),
    "cards": set(),
    "transactions": set(),
    "fraud_labels": {"superseded_in_document", "repeated_key"},
    "merchants": {"superseded"},
}

# Reasons that are not rejections at all and stay out of quarantine and audit.
SUPERSEDED_REASONS = {"superseded_in_document", "superseded"}


def conform_table(df: DataFrame, table_name: str) -> DataFrame:
    """Shape a frame as the declared table: its column names, order and types.

    Columns missing from the frame are NULL; extra columns are dropped.
    """
    present = set(df.columns)
    return df.select(
        *[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
          for f in TABLE_SCHEMAS[table_name].fields]
    )


STATE_AND_ZIP_FILLS = {"merchant_state": "No State", "zip": "No zip"}


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """Name of the first failing check, NULL when all pass (a NULL test passes)."""
    out = None
    for failed, name in checks:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def _distinct_rows(raw: DataFrame) -> DataFrame:
    """Fold exact repeats into one row with `n_copies`.

    A plain aggregation: copies collapse map-side before the shuffle, so even
    a row repeated across a third of the input costs one row per map task.
    """
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def _flag_conflicts(staged: DataFrame, valid: Column, keys, flag: str) -> DataFrame:
    """Add boolean `flag`: true where more than one valid row shares the key values.

    Key counts are partial aggregates (a hot key costs one row per map task);
    the few conflicting keys are joined back, which adaptive execution turns
    into a broadcast when their measured size is small and splits when skewed.
    """
    aliases = [f"_key{i}" for i in range(len(keys))]
    # Counting valid rows with a conditional sum, rather than filtering first,
    # leaves this side's input identical to the main side's, so Spark runs the
    # de-duplication stage once and reuses it.
    counts = (
        staged.groupBy(*[F.col(k).alias(a) for k, a in zip(keys, aliases)])
        .agg(F.sum(F.when(valid, 1).otherwise(0)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*aliases, F.lit(True).alias(flag))
    )
    # Null-safe equality groups NULL keys together, as the counts do, and adds
    # no inferred NOT NULL filter, so both sides share the same upstream stage.
    cond = None
    for k, a in zip(keys, aliases):
        c = F.col(k).eqNullSafe(F.col(a))
        cond = c if cond is None else (cond & c)
    return (
        staged.join(counts, cond, "left")
        .drop(*aliases)
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    )


# --- transactions -----------------------------------------------------------------

def classify_transactions(raw: DataFrame) -> DataFrame:
    """Classify distinct raw transaction rows.

    A row is valid when its date is real `yyyy-MM-dd HH:mm:ss` text on or after
    2010-01-01 and its amount is NULL or signed dollars. Different valid rows
    sharing an id within one yearly partition are all rejected as repeated_key.
    """
    staged = _parsed_transactions(_distinct_rows(raw))
    flagged = _flag_conflicts(staged, F.col("row_reason").isNull(), ["id", "partition_year"], "_conflict")
    return flagged.withColumn(
        "reason",
        F.coalesce(F.col("row_reason"), F.when(F.col("_conflict"), F.lit("repeated_key"))),
    ).drop("row_reason", "_conflict")


def repeated_ids(raw: DataFrame) -> DataFrame:
    """The ids that more than one raw row holds, copies and invalid rows included."""
    return raw.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where("id IS NOT NULL AND _n > 1").select("id")


def part_transactions(raw: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Part raw rows by the `repeated_ids` into loaded ones and others that need `classify_transactions`.

    A valid row whose id no other row has can be neither repeated nor contradicted. It is loaded without meeting other
    rows, and comes as `classify_transactions` would return it. The others, usually few, are raw rows. They
    hold all copies and rivals of each other, so their reasons are the same as among all rows.
    """
    meets_others = F.col("id").isNull() | F.col("_repeated").isNotNull()
    marked = raw.join(repeated.withColumn("_repeated", F.lit(True)), "id", "left").select(*raw.columns, meets_others.alias("_meets_others"))
    parsed = _parsed_transactions(marked)
    loaded = F.col("row_reason").isNull() & ~F.col("_meets_others")
    alone = parsed.where(loaded).drop("_meets_others", "row_reason").withColumns(
        {"n_copies": F.lit(1).cast("bigint"), "reason": F.lit(None).cast("string")})
    return alone, parsed.where(~loaded).select(*raw.columns)


def _parsed_transactions(rows: DataFrame) -> DataFrame:
    """Add the parsed date and amount, the yearly partition, and why a row is invalid by itself."""
    tdate = timestamp_text_date("date")
    return rows.select(
        *rows.columns,
        F.when(is_timestamp_text("date"), tdate).alias("transaction_date"),
        decimal_money("amount").alias("amount_value"),
        _first_failure(
            (~F.coalesce(is_timestamp_text("date"), F.lit(False)), "bad_date"),
            (tdate < F.lit(f"{FIRST_PARTITION_YEAR}-01-01").cast("date"), "date_before_2010"),
            (F.col("amount").isNotNull() & ~is_decimal_money("amount"), "bad_amount"),
        ).alias("row_reason"),
    ).withColumn("partition_year", partition_year("transaction_date"))


def transactions_table(classified: DataFrame) -> DataFrame:
    """Loaded rows of `classify_transactions` in the transactions table layout."""
    return _transactions_layout(classified.where(F.col("reason").isNull()))


def _transactions_layout(rows: DataFrame) -> DataFrame:
    loaded = (
        rows.drop("errors", "amount")
        .withColumnsRenamed({"id": "transaction_id", "amount_value": "amount"})
        .fillna(STATE_AND_ZIP_FILLS)
    )
    return conform_table(loaded, "transactions")


def clean_transactions(raw: DataFrame) -> DataFrame:
    """The transactions table without the reasons: the loaded rows of `classify_transactions`.

    Valid rows meet once, by id and yearly partition, with two digests of the whole raw row.
    Where the least and the greatest digest agree, all rows are copies and one is kept;
    where they differ, the key is in conflict and none is. Only the columns that a caller uses are moved.
    """
    valid = _parsed_transactions(raw).where(F.col("row_reason").isNull()).withColumns(row_digests(raw.columns))
    carried = [c for c in valid.columns if c not in ("id", "partition_year", "errors", "amount", "row_reason", "_digest0", "_digest1")]
    digests = [f(f"_digest{seed}").alias(f"_{name}{seed}") for seed in (0, 1) for name, f in (("least", F.min), ("greatest", F.max))]
    folded = valid.groupBy("id", "partition_year").agg(*digests, *(F.first(c).alias(c) for c in carried))
    return _transactions_layout(folded.where("_least0 = _greatest0 and _least1 = _greatest1"))


# --- users ------------------------------------------------------------------------

USER_MONEY = ["per_capita_income", "yearly_income", "total_debt"]


def classify_users(raw: DataFrame) -> DataFrame:
    """Classify distinct raw user rows: money text must be signed whole dollars, and no other row may have the id."""
    rows = _distinct_rows(raw)
    bad_money = None
    for c in USER_MONEY:
        bad = F.col(c).isNotNull() & ~is_whole_money(c)
        bad_money = bad if bad_money is None else (bad_money | bad)
    staged = rows.withColumn("row_reason", _first_failure((bad_money, "bad_money")))
    flagged = _flag_conflicts(staged, F.lit(True), ["id"], "_conflict")
    return flagged.withColumn(
        "reason", F.coalesce(F.col("row_reason"), F.when(F.col("_conflict"), F.lit("repeated_key")))
    ).drop("row_reason", "_conflict")


def users_table(classified: DataFrame) -> DataFrame:
    loaded = classified.where(F.col("reason").isNull())
    return conform_table(loaded.withColumns({c: whole_money(c) for c in USER_MONEY}), "users")


def clean_users(raw: DataFrame) -> DataFrame:
    return users_table(classify_users(raw))


# --- cards ------------------------------------------------------------------------

CARD_MONTHS = ["expires", "acct_open_date"]


def classify_cards(raw: DataFrame) -> DataFrame:
    """Classify distinct raw card rows.

    Checks run in order, and the first that fails gives the reason. A card number or id
    counts as shared if any other row has it, even one that is itself rejected.
    """
    rows = _distinct_rows(raw)
    bad_month = None
    for c in CARD_MONTHS:
        bad = F.col(c).isNotNull() & ~is_month_text(c)
        bad_month = bad if bad_month is None else (bad_month | bad)
    staged = rows.withColumn(
        "row_reason",
        _first_failure(
            (F.col("credit_limit").isNotNull() & ~is_whole_money("credit_limit"), "bad_money"),
            (bad_month, "bad_month"),
            (F.col("card_number").isNull(), "null_card_number"),
        ),
    )
    staged = _flag_conflicts(staged, F.lit(True), ["card_number"], "_shared")
    staged = staged.withColumn(
        "row_reason",
        F.coalesce(F.col("row_reason"), F.when(F.col("_shared"), F.lit("repeated_card_number"))),
    ).drop("_shared")
    flagged = _flag_conflicts(staged, F.lit(True), ["id"], "_conflict")
    return flagged.withColumn(
        "reason", F.coalesce(F.col("row_reason"), F.when(F.col("_conflict"), F.lit("repeated_key")))
    ).drop("row_reason", "_conflict")


def cards_table(classified: DataFrame) -> DataFrame:
    loaded = classified.where(F.col("reason").isNull()).withColumns(
        {"credit_limit": whole_money("credit_limit"), **{c: month_start(c) for c in CARD_MONTHS}}
    )
    return conform_table(loaded, "cards")


def clean_cards(raw: DataFrame) -> DataFrame:
    return cards_table(classify_cards(raw))


# --- fraud labels -----------------------------------------------------------------

def classify_labels(batches: DataFrame) -> DataFrame:
    """Classify every (key, label) entry of the label documents.

    Keys must be integers. Within a document the last occurrence of an id
    wins (earlier ones are `superseded_in_document`); across documents the
    earliest by (received_at, batch_id) wins and later deliveries are
    `repeated_key`.

    Entries are first reduced to one row per (id, document), a group no larger
    than one document. The winning document per id is chosen over those
    rows, so an id delivered very often costs one row per delivery, not one
    per entry. Entries with a bad key never enter the shuffle by id.
    """
    entries = label_entries(batches).withColumn("transaction_id", integer_key("key"))
    good = entries.where(F.col("transaction_id").isNotNull())
    per_doc = good.groupBy("transaction_id", "batch_id", "received_at").agg(F.max("pos").alias("last_pos"))
    by_arrival = Window.partitionBy("transaction_id").orderBy("received_at", "batch_id")
    per_doc = per_doc.select(
        "transaction_id", "batch_id", "last_pos",
        (F.row_number().over(by_arrival) == 1).alias("winning_doc"),
    )
    ranked = good.join(per_doc, ["transaction_id", "batch_id"], "inner").select(
        *entries.columns,
        F.when(F.col("pos") < F.col("last_pos"), F.lit("superseded_in_document"))
        .when(F.col("winning_doc"), F.lit(None))
        .otherwise(F.lit("repeated_key"))
        .alias("reason"),
    )
    bad = entries.where(F.col("transaction_id").isNull()).withColumn("reason", F.lit("bad_key"))
    return ranked.unionByName(bad).withColumn("n_copies", F.lit(1).cast("bigint"))


def labels_table(classified: DataFrame) -> DataFrame:
    return conform_table(classified.where(F.col("reason").isNull()), "fraud_labels")


def clean_labels(batches: DataFrame) -> DataFrame:
    return labels_table(classify_labels(batches))


# --- category codes ---------------------------------------------------------------

CODE_PATTERN = r"^[0-9]+\z"


def classify_codes(files: DataFrame) -> DataFrame:
    """Classify every (code, description) entry of the category-code files.

    Codes must be digits. The entry from the latest published file wins, and
    within a file the last occurrence; the others are `superseded`.
    """
    entries = code_entries(files).withColumn(
        "merchant_id",
        F.when(F.regexp_like("code", F.lit(CODE_PATTERN)), F.col("code").try_cast("bigint")),
    )
    ordered = Window.partitionBy("merchant_id").orderBy(
        F.col("published_at").desc(), F.col("file_id").desc(), F.col("pos").desc()
    )
    reason = (
        F.when(F.col("merchant_id").isNull(), F.lit("bad_key"))
        .when(F.row_number().over(ordered) == 1, F.lit(None))
        .otherwise(F.lit("superseded"))
    )
    return entries.withColumn("reason", reason).withColumn("n_copies", F.lit(1).cast("bigint"))


def merchants_table(classified: DataFrame) -> DataFrame:
    return conform_table(classified.where(F.col("reason").isNull()), "merchants")


def clean_codes(files: DataFrame) -> DataFrame:
    return merchants_table(classify_codes(files))


# --- counts -----------------------------------------------------------------------

def rejected_units(classified: DataFrame) -> DataFrame:
    """Units that cleaning rejected (superseded occurrences are not rejections)."""
    return classified.where(
        F.col("reason").isNotNull() & ~F.col("reason").isin(sorted(SUPERSEDED_REASONS))
    )


def load_counts(classified: DataFrame, table_name: str) -> DataFrame:
    """One row: rows_read, rows_loaded, rows_repeated, rows_rejected of one table."""
    repeat_reasons = sorted(REPEAT_REASONS[table_name]) or ["\u0000"]
    reason = F.col("reason")
    return classified.agg(
        F.sum("n_copies").alias("rows_read"),
        F.count_if(reason.isNull()).alias("rows_loaded"),
        (F.sum(F.col("n_copies") - 1) + F.count_if(reason.isin(repeat_reasons))).alias("rows_repeated"),
        F.count_if(reason.isNotNull() & ~reason.isin(repeat_reasons)).alias("rows_rejected"),
    ).select(
        F.lit(table_name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows_read", "rows_loaded", "rows_repeated", "rows_rejected")],
    )


def audit_counts(classified: DataFrame, table_name: str) -> DataFrame:
    """Rejected units per reason for one table."""
    return (
        rejected_units(classified)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(table_name).alias("table_name"), "reason", F.col("n_rows").cast("bigint"))
    )
