"""Readers and writers: raw exports, CSV, Parquet tables and appends."""

from cardledger.sources.files import (
    append_rows,
    csv_scan,
    csv_sink,
    read_raw,
    store_parsed,
    table_scan,
    unreadable_units,
)
from cardledger.sources.documents import (
    code_entries,
    label_entries,
    label_entries_from_large_file,
    read_json_documents,
)

__all__ = [
    "append_rows",
    "csv_scan",
    "csv_sink",
    "read_raw",
    "store_parsed",
    "table_scan",
    "unreadable_units",
    "code_entries",
    "label_entries",
    "label_entries_from_large_file",
    "read_json_documents",
]
