"""Reference SQL stating what each query returns, for checking the Spark jobs.

The statements run in DuckDB over the raw exports registered as views under
their table names (card_users, card_accounts, card_txns, label_batches,
mcc_code_files, charge_requests). Each query body lives in
`plans/sql/<query>.sql` beside the job code and shares the cleaning CTEs of
`plans/sql/clean_tables.sql`. Queries whose result is not exact (an
approximate count, a learned score, the SQL catalog) have no statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
PRELUDE = "clean_tables"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """Full statement for one query: cleaning CTEs followed by the query body."""
    prelude = _strip_comments(_read(PRELUDE))
    body = _strip_comments(_read(name))
    if body.upper().startswith("WITH RECURSIVE"):
        return f"WITH RECURSIVE {prelude},\n{body[len('WITH RECURSIVE'):].strip()}"
    return f"WITH {prelude}\n{body}"


def reference_sql_catalog() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != PRELUDE}
