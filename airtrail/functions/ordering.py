"""Sort keys that put NULLs last inside ``min``/``max`` of a struct.

Spark orders NULL before any value. Prefixing each value with its own
``isnull`` flag turns that into nulls-last, which lets a top-one choice be an
ordinary aggregate (``min`` of a struct) that combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_fields(*columns: tuple[str, Column]) -> list[Column]:
    """Struct fields ``(_n_<name>, <name>)`` for each named column, in order."""
    fields: list[Column] = []
    for name, column in columns:
        fields.append(column.isNull().alias(f"_n_{name}"))
        fields.append(column.alias(name))
    return fields
