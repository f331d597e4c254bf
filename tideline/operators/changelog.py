"""Change-log messages (canal JSON) as signed row images, and aggregates kept correct under them.

INSERT gives a +1 image, DELETE a -1 image, and UPDATE a -1 image of the row
before (the data row overlaid with the ``old`` values, where a present null
means "was null") and a +1 image of the row after. Sums of ``weight * value``
and ``weight`` then give correct totals and row counts after any mix of
changes; a group whose count returns to 0 no longer exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _present(v: str, col: str) -> str:
    raw = f"variant_get({v}, '$.{col}', 'variant')"
    return f"({raw} IS NOT NULL)"


def canal_images(messages: DataFrame, offset: str, message: str, columns: Sequence[str]) -> DataFrame:
    """Row images of every data row: ``offset``, ``row_index``, ``op``, ``weight`` and ``columns`` as text.

    DDL messages, messages without data rows and types other than INSERT, UPDATE and DELETE are skipped.
    """
    # Parsed once per message: a generator output is not inlined into the filters below.
    m = messages.selectExpr(offset, f"inline(array(named_struct('_j', try_parse_json({message}))))")
    m = m.selectExpr(
        offset,
        "try_variant_get(_j, '$.type', 'string') AS _type",
        "coalesce(try_variant_get(_j, '$.isDdl', 'boolean'), false) AS _ddl",
        "try_variant_get(_j, '$.data', 'array<variant>') AS _data",
        "try_variant_get(_j, '$.old', 'array<variant>') AS _old")
    m = m.where("NOT _ddl AND _type IN ('INSERT', 'UPDATE', 'DELETE') AND size(_data) > 0")
    rows = m.selectExpr(offset, "_type", "_old", "posexplode(_data) AS (row_index, _row)")
    rows = rows.selectExpr("*", "CASE WHEN _type = 'UPDATE' THEN try_element_at(_old, row_index + 1) END AS _before")
    after = {c: f"try_variant_get(_row, '$.{c}', 'string')" for c in columns}
    before = {c: (f"CASE WHEN {_present('_before', c)} THEN try_variant_get(_before, '$.{c}', 'string') "
                  f"ELSE {after[c]} END") for c in columns}
    def image(op: str, weight: str, values: dict[str, str]) -> str:
        fields = ", ".join(f"'{c}', {e}" for c, e in values.items())
        return f"named_struct('op', {op}, 'weight', {weight}, {fields})"

    before_op, after_op = "'UPDATE_BEFORE'", "'UPDATE_AFTER'"
    signed = "CASE WHEN _type = 'DELETE' THEN -1 ELSE 1 END"
    update = f"array({image(before_op, '-1', before)}, {image(after_op, '1', after)})"
    single = f"array({image('_type', signed, after)})"
    images = rows.selectExpr(offset, "CAST(row_index AS int) AS row_index", "_type",
                             f"inline(CASE WHEN _type = 'UPDATE' THEN {update} ELSE {single} END)")
    return images.drop("_type")


def weighted_totals(images: DataFrame, keys: Sequence[Column], value: str, total_type: str) -> DataFrame:
    """Per group: ``n`` = sum of weights, ``total`` = sum of weight * value (null when no value is left).

    Groups with ``n`` = 0 are dropped. Keeps ``_valued`` (weights of rows with a value) for merging.
    """
    g = images.groupBy(*keys).agg(
        F.sum("weight").alias("n"),
        F.sum(F.when(F.col(value).isNotNull(), F.col("weight") * F.col(value))).alias("_sum"),
        F.sum(F.when(F.col(value).isNotNull(), F.col("weight"))).alias("_valued"))
    return (g.where(F.col("n") != 0)
            .withColumn("total", F.when(F.col("_valued") != 0, F.col("_sum").try_cast(total_type))))
