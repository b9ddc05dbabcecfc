"""JSON reply helpers built on Spark's variant type.

Replies are parsed once with ``try_parse_json``; text that is not JSON
(HTML error pages, truncated bodies) becomes null instead of failing the job.
Kinds of leaf values are read from ``schema_of_variant`` so a JSON string
``"1.9"`` is never mistaken for the number 1.9.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareplane.functions.text import as_col


def parse(body: Column | str) -> Column:
    return F.try_parse_json(as_col(body))


def as_array(v: Column | str, path: str = "$") -> Column:
    """The value at ``path`` as ``array<variant>``, or null when it is not an array."""
    return F.try_variant_get(as_col(v), path, "array<variant>")


def is_object(v: Column | str) -> Column:
    return F.try_variant_get(as_col(v), "$", "map<string,variant>").isNotNull()


def kind(v: Column | str, path: str) -> Column:
    """'number', 'string', 'boolean', 'null' (JSON null), 'object', 'array' or 'absent'."""
    leaf = F.variant_get(as_col(v), path, "variant")
    t = F.schema_of_variant(leaf)
    return (
        F.when(leaf.isNull(), F.lit("absent"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.isNotNull(), F.lit("number"))
    )


def get_string(v: Column | str, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    leaf = F.variant_get(as_col(v), path, "variant")
    return F.when(F.schema_of_variant(leaf) == "STRING", F.try_variant_get(leaf, "$", "string"))


def get_number(v: Column | str, path: str) -> Column:
    """The value at ``path`` when it is a JSON number, as a double, else null."""
    return F.when(kind(v, path) == "number", F.try_variant_get(as_col(v), path, "double"))


def get_truncated_int(v: Column | str, path: str) -> Column:
    """A JSON number truncated toward zero, true as 1 and false as 0; else null."""
    k = kind(v, path)
    return (
        F.when(k == "number", F.try_variant_get(as_col(v), path, "double").try_cast("int"))
        .when(k == "boolean", F.try_variant_get(as_col(v), path, "boolean").cast("int"))
    )
