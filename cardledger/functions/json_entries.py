"""Flattening of JSON key-value documents into one row per entry."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KEY_PATTERN = r"^-?[0-9]+\z"


def json_object_entries(payload, path=None):
    """Expression yielding (pos, key, value) rows for every entry of a JSON object.

    `path` names a member holding the object (for example `target`); without it
    the payload itself is the object. Entries keep document order and repeated
    keys are kept, so callers decide which occurrence wins. JSON null values
    become NULL. A text that is not one valid JSON document yields no entries, not even those before its fault.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    if path is None:
        parsed = F.from_json(col, "map<string,string>")
    else:
        parsed = F.from_json(col, f"struct<`{path}`: map<string,string>>")[path]
    return F.posexplode(F.when(is_json_document(col), parsed)).alias("pos", "key", "value")


def is_json_document(payload) -> Column:
    """Whether a text is one whole, valid JSON object, with nothing before or after it."""
    col = F.col(payload) if isinstance(payload, str) else payload
    # As the only element of an array and of an object, the text is parsed to its very end, whatever brackets it closes.
    alone = F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1
    member = F.size(F.json_object_keys(F.concat(F.lit('{"document":'), col, F.lit("}")))) == 1
    return F.coalesce(alone & member & F.json_object_keys(col).isNotNull(), F.lit(False))


def integer_key(c) -> Column:
    """Key text as BIGINT where it is an optional minus and digits, else NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.regexp_like(col, F.lit(INTEGER_KEY_PATTERN)), col.try_cast("bigint"))
