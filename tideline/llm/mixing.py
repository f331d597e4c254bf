"""Mixing sources to target weights by capped water-filling.

Every source has a weight and may be repeated at most ``max_epochs`` times. The budget of
words is shared by weight; a source whose share exceeds its cap is held there and its excess
goes to the others by weight, until no share exceeds its cap. A source is then taken as many
whole times as its target allows, and the rest of the target is filled by documents in a
seeded order, the last of them cut to fit. Only DataFrame functions are used.

No source is gathered in one place: its documents fall into ``SLOTS`` slots by a seeded hash,
words are summed by slot, and only the documents of the slot in which the target is reached
are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.session import ensure_checkpoint_dir

SLOTS = 4096
#: Words are separated by the six ASCII white-space characters.
WORD = r"[^\\x20\\x09-\\x0D]+"
WORD_START = r"(?<=[\\x20\\x09-\\x0D])(?=[^\\x20\\x09-\\x0D])"
#: Weights of sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)


def word_count(text: str = "text") -> Column:
    """Number of words in a text; 0 for null."""
    return F.expr(f"coalesce(regexp_count({text}, '{WORD}'), 0)").cast("long")


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    Sources reach their caps in the order of cap over weight. Before a source in that order,
    what the capped ones leave, shared by the weights that remain, is the level at which the
    others stand; the first source whose cap is not below its level, and all after it, are not capped.
    Its level is the highest of theirs.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(F.col("__fill"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    return (sources.withColumn("__cap", cap).withColumn("__fill", F.col("__cap") / F.col("weight"))
            .withColumn("__level", (F.sum("source_size").over(every) - F.coalesce(F.sum("__cap").over(before), F.lit(0.0)))
                        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
            .withColumn("__level", F.max(F.when(F.col("__fill") >= F.col("__level"), F.col("__level"))).over(every))
            .withColumn("target", F.least("__cap", F.coalesce(F.col("__level") * F.col("weight"), F.col("__cap"))))
            .drop("__cap", "__fill", "__level"))


def mix_sources(docs: DataFrame, key: str, max_epochs: float = 3.0, seed: int = 0, text: str = "text",
                source: str = "source", weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """All rows of ``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    ``taken`` is what the mix takes of a document: ``size`` for each whole repetition, and less
    for the one document of a source that is cut so that the source meets its target. A null
    source is a source of its own and comes last; null and empty texts have size 0 and are never
    taken. Rows with one ``key`` share a slot but are counted each. Columns of ``docs`` that
    have one of the new names are replaced.
    """
    new = ["size", "source_size", "target", "taken"]
    rows = docs.drop(*new).withColumn("size", word_count(text)).withColumn(
        "__slot", F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(SLOTS)))
    ensure_checkpoint_dir(docs.sparkSession)
    slots = rows.groupBy(F.col(source).alias("source"), "__slot").agg(F.sum("size").alias("words")).checkpoint()
    sums = slots.groupBy("source").agg(F.sum("words").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(w) for w in weights])
    targets = water_fill(sums.withColumn("weight", F.get(listed, place % len(weights))), max_epochs).withColumn(
        "__whole", F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("__rest", F.round("target").cast("long") - F.col("__whole") * F.col("source_size"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("__cut"))
    plan = (slots.withColumnRenamed("source", "__of").withColumnRenamed("__slot", "__cut")
            .join(targets, F.col("__of").eqNullSafe(F.col("source"))).drop("__of")
            .withColumn("__upto", upto).where("__upto > __rest")
            .groupBy("source").agg(*[F.min_by(c, "__cut").alias(c) for c in ("source_size", "target", "__whole")],
                                   F.min("__cut").alias("__cut"),
                                   F.min_by(F.col("__rest") - F.col("__upto") + F.col("words"), "__cut").alias("__left")))
    plan = plan.withColumnRenamed("source", "__source")
    joined = rows.join(plan, F.col(source).eqNullSafe(F.col("__source")), "left").withColumn(
        "__cut", F.coalesce("__cut", F.lit(-1)))
    clear = joined.where("__slot != __cut").withColumn("taken", F.col("size") * (
        F.coalesce("__whole", F.lit(0)) + F.when(F.col("__slot") < F.col("__cut"), 1).otherwise(0)))
    order = Window.partitionBy("__source").orderBy(F.xxhash64(F.col(key), F.lit(seed + 1)), F.col(key), F.col("size"))
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = joined.where("__slot = __cut").withColumn("taken", F.col("size") * F.col("__whole") + F.greatest(
        F.lit(0), F.least(F.col("size"), F.col("__left") - before)))
    return clear.unionByName(cut).withColumns({
        "source_size": F.coalesce("source_size", F.lit(0)), "target": F.coalesce("target", F.lit(0.0)),
        "taken": F.col("taken").cast("long")}).drop("__slot", "__source", "__cut", "__whole", "__left")


def mixed_copies(mixed: DataFrame, text: str = "text") -> DataFrame:
    """One row for each repetition that the mix takes, numbered in ``copy``; a cut repetition keeps its first words."""
    copies = mixed.where("taken > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    pieces = F.expr(f"split({text}, '{WORD_START}')")
    lead = F.expr(f"cast({text} rlike '^[\\\\x20\\\\x09-\\\\x0D]' as int)")
    return copies.withColumn(text, F.when(left >= F.col("size"), F.col(text)).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), (left + lead).cast("int")), "")))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs, "doc_id").select("doc_id", "size", "source_size", "target", "taken", "source")
