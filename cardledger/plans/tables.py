"""The five clean tables, opened either from raw exports or from a warehouse.

`Tables.from_raw` cleans on the fly (plans are lazy; only `transactions_classified` first stores which ids are repeated);
`Tables.from_warehouse` opens tables published by the load job. Reports take
plain DataFrames, so they run the same against either.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import cleaning
from cardledger.plans.storage import written_once
from cardledger.sources import read_raw, table_scan

#: Up to this many repeated ids, 8 bytes each, are sent to every task. All other rows then stay where they are.
SENT_IDS = 4_000_000


def parted_transactions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Loaded transactions that meet no other row, and the raw rows that have to be compared; see `cleaning.part_transactions`."""
    repeated = written_once(cleaning.repeated_ids(raw), "repeated-ids")
    return cleaning.part_transactions(raw, F.broadcast(repeated) if repeated.count() <= SENT_IDS else repeated)


class Tables:
    def __init__(self, spark: SparkSession, raw_dir: str | None = None, warehouse: str | None = None,
                 raw_format: str = "parquet"):
        self.spark = spark
        self.raw_dir = raw_dir
        self.warehouse = warehouse
        self.raw_format = raw_format

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_dir: str, raw_format: str = "parquet") -> "Tables":
        """Clean the exports in `raw_dir` on the fly (`raw_format` is parquet or files)."""
        return cls(spark, raw_dir=raw_dir, raw_format=raw_format)

    @classmethod
    def from_warehouse(cls, spark: SparkSession, warehouse: str) -> "Tables":
        return cls(spark, warehouse=warehouse)

    def raw(self, name: str) -> DataFrame:
        if self.raw_dir is None:
            raise ValueError("these tables were opened without raw exports")
        return read_raw(self.spark, self.raw_dir, name, fmt=self.raw_format)

    def _stored(self, name: str) -> DataFrame:
        return table_scan(self.spark, f"{self.warehouse}/{name}")

    # Classifications keep every unit with its reason; the tables keep loaded rows.
    @cached_property
    def transactions_classified(self) -> DataFrame:
        alone, others = parted_transactions(self.raw("card_txns"))
        return alone.unionByName(cleaning.classify_transactions(others))

    @cached_property
    def users_classified(self) -> DataFrame:
        return cleaning.classify_users(self.raw("card_users"))

    @cached_property
    def cards_classified(self) -> DataFrame:
        return cleaning.classify_cards(self.raw("card_accounts"))

    @cached_property
    def labels_classified(self) -> DataFrame:
        return cleaning.classify_labels(self.raw("label_batches"))

    @cached_property
    def codes_classified(self) -> DataFrame:
        return cleaning.classify_codes(self.raw("mcc_code_files"))

    @cached_property
    def transactions(self) -> DataFrame:
        if self.warehouse:
            return self._stored("transactions")
        return cleaning.clean_transactions(self.raw("card_txns"))

    @cached_property
    def whole_transactions(self) -> DataFrame:
        """The same table as `transactions`, for jobs that use all its columns: two passes, but few rows are moved."""
        if self.warehouse:
            return self._stored("transactions")
        return cleaning.transactions_table(self.transactions_classified)

    @cached_property
    def users(self) -> DataFrame:
        if self.warehouse:
            return self._stored("users")
        return cleaning.users_table(self.users_classified)

    @cached_property
    def cards(self) -> DataFrame:
        if self.warehouse:
            return self._stored("cards")
        return cleaning.cards_table(self.cards_classified)

    @cached_property
    def fraud_labels(self) -> DataFrame:
        if self.warehouse:
            return self._stored("fraud_labels")
        return cleaning.labels_table(self.labels_classified)

    @cached_property
    def merchants(self) -> DataFrame:
        if self.warehouse:
            return self._stored("merchants")
        return cleaning.merchants_table(self.codes_classified)

    @cached_property
    def charge_requests(self) -> DataFrame:
        return self.raw("charge_requests")
