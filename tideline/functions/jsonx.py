"""Typed reads from JSON text through Spark's variant type.

``try_parse_json`` gives null for text that is not JSON, so a malformed
message is detected without a corrupt-record column, and ``try_variant_get``
casts each field on its own (a quoted ``"4521"`` reads as 4521).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    return F.try_parse_json(text)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def present(v: Column, path: str) -> Column:
    """The field exists and is not JSON null."""
    raw = F.variant_get(v, path, "variant")
    return raw.isNotNull() & ~F.is_variant_null(raw)


def get(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def integral(v: Column, path: str, dtype: str = "long") -> Column:
    """The field as ``dtype`` when it holds an integral number (bare or quoted), else null."""
    d = F.try_variant_get(v, path, "decimal(38,18)")
    return F.when(d == F.floor(d), d.try_cast(dtype))


def integral_ok(v: Column, path: str, dtype: str = "long") -> Column:
    """True when the field is absent, null, or integral and within ``dtype``."""
    return ~present(v, path) | integral(v, path, dtype).isNotNull()
