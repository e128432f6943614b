"""Column expressions for the dump's text-encoded attributes.

All of these are built-in Spark expressions (JVM side, whole-stage codegen); none needs Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine ambience keys the recommender uses as flags.
AMBIENCE_KEYS = ["romantic", "intimate", "classy", "hipster", "divey", "touristy", "trendy", "upscale", "casual"]

#: Characters that ``split_list`` trims from its pieces.
WHITE_SPACE = " \t\n\x0b\f\r"

# One dict entry: an optionally u-prefixed quoted key, a colon and True, False or None.
_ENTRY = r"\s*u?'([^']*)'\s*:\s*(True|False|None)\s*"
_ENTRY_NOGROUP = r"\s*u?'[^']*'\s*:\s*(?:True|False|None)\s*"
_WELL_FORMED = r"^\{(?:" + _ENTRY_NOGROUP + r"(?:," + _ENTRY_NOGROUP + r")*|\s*)\}$"


def is_dict_literal(c: Column) -> Column:
    """True when ``c`` is a brace-enclosed list of ``'key': True|False|None`` entries ({} included)."""
    return F.coalesce(c.rlike(_WELL_FORMED), F.lit(False))


def parse_dict_entries(c: Column) -> Column:
    """Parse a Python-style flat dict literal into ``array<struct<key string, value boolean>>``.

    ``None`` values become null. A key written twice keeps its last value, at its last position.
    Text that is null, ``None`` or not well formed gives null.
    """
    keys = F.regexp_extract_all(c, F.lit(_ENTRY), 1)
    vals = F.regexp_extract_all(c, F.lit(_ENTRY), 2)
    entries = F.zip_with(
        keys, vals,
        lambda k, v: F.struct(k.alias("key"),
                              F.when(v == "True", F.lit(True)).when(v == "False", F.lit(False))
                              .otherwise(F.lit(None).cast("boolean")).alias("value")))
    n = F.size(keys)
    # Keep an entry only at the last occurrence of its key.
    last_only = F.filter(entries, lambda e, i: i == n - F.array_position(F.reverse(keys), e["key"]))
    return F.when(is_dict_literal(c), last_only)


def parse_dict(c: Column) -> Column:
    """``parse_dict_entries`` as a ``map<string, boolean>``."""
    return F.map_from_entries(parse_dict_entries(c))


def map_flag(m: Column, key: str) -> Column:
    """1 when the map holds ``key`` -> true, else 0 (absent, false or null value)."""
    return F.coalesce(F.try_element_at(m, F.lit(key)), F.lit(False)).cast("int")


def map_flag_truthy(m: Column, key: str) -> Column:
    """Python truthiness of ``dict.get(key, NaN)``: absent or true give 1; false or None give 0."""
    present = F.array_contains(F.map_keys(m), F.lit(key))
    return F.when(~present, 1).when(F.try_element_at(m, F.lit(key)), 1).otherwise(0)


def true_flag(c: Column) -> Column:
    """1 exactly when the text is ``True``; ``False``, ``None``, null and anything else give 0."""
    return F.coalesce(c == "True", F.lit(False)).cast("int")


def truthy_flag(c: Column) -> Column:
    """1 when the text is non-empty (so ``True``, ``False`` and ``None`` all give 1), else 0."""
    return F.coalesce(F.length(c) > 0, F.lit(False)).cast("int")


def unquote(c: Column) -> Column:
    """The text between the first and the last single quote: ``u'quiet'`` gives ``quiet``.

    Null, ``None`` and text without two single quotes give null.
    """
    return F.when(c.rlike(r"(?s)'.*'"), F.regexp_extract(c, r"(?s)'(.*)'", 1))


def split_list(c: Column, none_token: str = "None") -> Column:
    """Split a comma list into trimmed, non-empty pieces; ``None`` or null give an empty array."""
    pieces = F.transform(F.split(c, ","), lambda x: F.btrim(x, F.lit(WHITE_SPACE)))
    return F.when(c.isNull() | (c == none_token), F.array().cast("array<string>")) \
        .otherwise(F.filter(pieces, lambda x: F.length(x) > 0))


def integer_text(c: Column) -> Column:
    """The text as an int when it is a plain integer, else null."""
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(c).try_cast("int"))
