"""Parsing of dollar text, timestamps and month dates as built-in expressions.

Every parser comes as a pair: a validity predicate and a converter. The
converter is only meaningful where the predicate holds, so cleaning jobs can
route invalid values to quarantine instead of silently turning them into NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.schemas import MONEY, OPEN_PARTITION_YEAR

WHITE_SPACE = " \t\n\r\f\v"
# Signed whole dollars, and signed dollars with at most two decimals.
WHOLE_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]{0,2})?\z"
# `yyyy-MM-dd HH:mm:ss` with hours 00-23 and minutes and seconds 00-59.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
MONTH_PATTERN = r"^[0-9]{2}/[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove surrounding white space: tabs and line breaks as well as spaces."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def strip_dollar(c) -> Column:
    """Remove every '$' and surrounding white space."""
    return strip(F.replace(_col(c), F.lit("$"), F.lit("")))


def is_decimal_money(c) -> Column:
    """True where the text is signed dollars with up to two decimals that fit the money type."""
    s = strip_dollar(c)
    return F.regexp_like(s, F.lit(DECIMAL_PATTERN)) & s.try_cast(MONEY).isNotNull()


def decimal_money(c) -> Column:
    """Dollar text as DECIMAL(18,2); NULL where invalid or NULL."""
    s = strip_dollar(c)
    return F.when(F.regexp_like(s, F.lit(DECIMAL_PATTERN)), s.try_cast(MONEY))


def is_whole_money(c) -> Column:
    """True where the text is signed whole dollars that fit an INT."""
    s = strip_dollar(c)
    return F.regexp_like(s, F.lit(WHOLE_PATTERN)) & s.try_cast("int").isNotNull()


def whole_money(c) -> Column:
    s = strip_dollar(c)
    return F.when(F.regexp_like(s, F.lit(WHOLE_PATTERN)), s.try_cast("int"))


def is_timestamp_text(c) -> Column:
    """True where trimmed text is `yyyy-MM-dd HH:mm:ss` naming a real calendar time.

    The calendar check uses the date part only, so the result does not depend
    on the session time zone.
    """
    s = strip(c)
    return F.regexp_like(s, F.lit(TIMESTAMP_PATTERN)) & F.try_to_date(
        F.substring(s, 1, 10), "yyyy-MM-dd"
    ).isNotNull()


def timestamp_text_date(c) -> Column:
    """Calendar date of a valid `yyyy-MM-dd HH:mm:ss` text."""
    return F.try_to_date(F.substring(strip(c), 1, 10), "yyyy-MM-dd")


def is_month_text(c) -> Column:
    s = _col(c)
    return F.regexp_like(s, F.lit(MONTH_PATTERN)) & F.try_to_date(s, "MM/yyyy").isNotNull()


def month_start(c) -> Column:
    """`MM/yyyy` text as the first day of that month."""
    s = _col(c)
    return F.when(F.regexp_like(s, F.lit(MONTH_PATTERN)), F.try_to_date(s, "MM/yyyy"))


def partition_year(date_col) -> Column:
    """Yearly partition of a date: its year, with every later year in the open partition."""
    return F.least(F.year(_col(date_col)), F.lit(OPEN_PARTITION_YEAR)).cast("int")


def padded_month_name(date_col) -> Column:
    """English month name in lower case, right-padded to nine characters."""
    return F.rpad(F.lower(F.date_format(_col(date_col), "MMMM")), 9, " ")


def row_digests(columns: list[str]) -> dict[str, Column]:
    """Two 64-bit digests of a row's values, `_digest0` and `_digest1`; rows with equal pairs are taken as equal."""
    # Hashes skip NULLs, so which columns are NULL is part of them.
    missing = sum((F.when(F.col(c).isNull(), 1 << i).otherwise(0) for i, c in enumerate(columns)), F.lit(0))
    return {f"_digest{seed}": F.xxhash64(F.lit(seed), missing, *columns) for seed in (0, 1)}
