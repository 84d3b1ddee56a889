"""Column expressions shared by the cleaning jobs and reports (all JVM-side)."""

from cardledger.functions.parsing import (
    decimal_money,
    is_decimal_money,
    is_whole_money,
    is_timestamp_text,
    is_month_text,
    month_start,
    padded_month_name,
    partition_year,
    row_digests,
    strip,
    strip_dollar,
    timestamp_text_date,
    whole_money,
)
from cardledger.functions.json_entries import integer_key, is_json_document, json_object_entries

__all__ = [
    "decimal_money",
    "is_decimal_money",
    "is_whole_money",
    "is_timestamp_text",
    "is_month_text",
    "month_start",
    "padded_month_name",
    "partition_year",
    "row_digests",
    "strip",
    "strip_dollar",
    "timestamp_text_date",
    "whole_money",
    "json_object_entries",
    "integer_key",
    "is_json_document",
]
