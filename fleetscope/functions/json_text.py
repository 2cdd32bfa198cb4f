"""Edits of JSON documents held as text: read fields, set top-level fields, rebind ids.

Documents are parsed into a map of variants for top-level edits, so nested values pass
through untouched; id rebinding is a plain text replacement of every occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.columns import ColumnOrName, col

# The value of the first key named dataSourceId in document order, at any depth.
FIRST_DATA_SOURCE_ID = r'"dataSourceId"\s*:\s*"((?:[^"\\]|\\.)*)"'


def top_level(doc: ColumnOrName, key: str) -> Column:
    """A top-level field as text (numbers as written, strings unquoted)."""
    return F.get_json_object(col(doc), f"$.{key}")


def first_value_of_key(doc: ColumnOrName, pattern: str = FIRST_DATA_SOURCE_ID) -> Column:
    return F.nullif(F.regexp_extract(col(doc), pattern, 1), F.lit(""))


def occurrences(doc: ColumnOrName, text: ColumnOrName) -> Column:
    """Non-overlapping occurrences of ``text`` in ``doc`` (0 for a NULL or empty text)."""
    d, t = col(doc), col(text)
    removed = F.length(d) - F.length(F.replace(d, t, F.lit("")))
    return F.when(t.isNull() | (F.length(t) == 0), F.lit(0)).otherwise(
        (removed / F.length(t)).cast("int"))


def set_top_level(doc: ColumnOrName, **values: Column) -> Column:
    """The document with top-level fields set to the given values.

    Existing fields keep their place in the document; missing ones are appended.
    """
    parsed = F.from_json(col(doc), "map<string,variant>")
    new = {name: value.cast("variant") for name, value in values.items()}

    def replaced(k, v):
        expr = None
        for name, value in new.items():
            expr = F.when(k == name, value) if expr is None else expr.when(k == name, value)
        return expr.otherwise(v)

    updated = F.transform_values(parsed, replaced)
    for name, value in new.items():
        updated = F.when(F.map_contains_key(updated, F.lit(name)), updated).otherwise(
            F.map_concat(updated, F.create_map(F.lit(name), value)))
    return F.to_json(updated)


def replace_text(doc: ColumnOrName, old: ColumnOrName, new: ColumnOrName) -> Column:
    """Every occurrence of ``old`` replaced by ``new``; a NULL or empty ``old`` changes nothing."""
    o = col(old)
    return F.when(o.isNull() | (o == ""), col(doc)).otherwise(F.replace(col(doc), o, col(new)))
