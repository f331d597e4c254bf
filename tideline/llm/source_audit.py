"""How the sources of a language differ in their words.

Texts are cut at white space, and equal chunks are counted together. Each distinct chunk is then
split into terms once, however often it occurs, and its terms are joined back to its counts. A term counts if
enough documents of its language hold it. From the counts follow smoothed shares of each
source and language, and the chi-square distances between them. All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.session import new_run_dir

#: What separates terms: every ASCII character but letters. White space is among them, so no term spans two chunks.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: A term counts if so many documents of its language hold it.
DOCUMENTS = 3
#: Shares are whole numbers of this part.
UNIT = 1_000_000_000
TOP = 200
#: A task counts the texts of so many bytes together, and so many rows of counts.
TEXT_BYTES, COUNTED_ROWS = 24 << 20, 1_000_000
#: ``n`` occurrences in document ``doc``, or in several documents if that is ``MANY``.
COUNTS = "lang string, source string, item string, doc long, n long"
MANY = -1


def fold(key: np.ndarray, doc: np.ndarray, n: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts added up by key and document; a key with ``least`` documents becomes one row of ``MANY``.

    Gives the place of a row with the same key in the input, the document and the sum of ``n``.
    """
    if not len(key):
        return key, doc, n
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    new_key = np.append(True, key[1:] != key[:-1])
    rows = np.flatnonzero(new_key | np.append(True, doc[1:] != doc[:-1]))
    n, doc, order = np.add.reduceat(n[order], rows), doc[rows], order[rows]
    runs = np.flatnonzero(new_key[rows])
    size = np.diff(runs, append=len(rows))
    many = (size >= least) | (doc[runs] == MANY)
    n[runs[many]] = np.add.reduceat(n, runs)[many]
    doc[runs[many]] = MANY
    kept = ~np.repeat(many, size)
    kept[runs] = True
    return order[kept], doc[kept], n[kept]


def codes(*columns: pa.Array) -> np.ndarray:
    """One number for each different combination of values."""
    out = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        known = column.dictionary_encode()
        out = out * len(known.dictionary) + known.indices.to_numpy()
    return out


def counted(lang: pa.Array, source: pa.Array, item: pa.Array, doc: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([lang, source, item, pa.array(doc), pa.array(n)], ["lang", "source", "item", "doc", "n"])


def gathered(batches: Iterator[pa.RecordBatch], full: Callable[[list[pa.RecordBatch]], bool], keys: tuple[str, ...] = ()) -> Iterator[pa.RecordBatch]:
    """Fewer and larger batches. With ``keys``, rows that follow one another with equal keys stay in one batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if held and full(held):
            whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            cut = whole.num_rows
            if keys:
                last = np.ones(cut, bool)
                for key in keys:
                    last &= pc.equal(whole[key], whole[key][-1]).to_numpy(zero_copy_only=False)
                cut = int(np.argmin(last[::-1]))
                cut = whole.num_rows - cut if cut else 0
            if cut:
                yield whole.slice(0, cut)
            held = [whole.slice(cut)] if cut < whole.num_rows else []
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def chunk_counts(docs: DataFrame, least: int) -> DataFrame:
    """Counts of the white-space chunks of all texts, as far as single tasks can add them up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, lambda held: sum(x["text"].nbytes for x in held) >= TEXT_BYTES):
            chunks = pc.ascii_split_whitespace(batch["text"])
            known = chunks.flatten().dictionary_encode()
            width = len(known.dictionary)
            found, n = np.unique(pc.list_parent_indices(chunks).to_numpy() * width + known.indices.to_numpy(), return_counts=True)
            row, chunk = np.divmod(found, max(1, width))
            at, doc, n = fold(codes(batch["lang"], batch["source"])[row] * width + chunk, batch["row"].to_numpy()[row], n, least)
            row = pa.array(row[at])
            yield counted(batch["lang"].take(row), batch["source"].take(row), known.dictionary.take(pa.array(chunk[at])), doc, n)

    return docs.select("lang", "source", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(count, COUNTS)


def together(counts: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` one after the other in one task. There are few for each task that counted, and source."""
    return counts.repartition(*keys).sortWithinPartitions(*keys)


def term_counts(chunks: DataFrame, least: int) -> DataFrame:
    """One row for each term that ``least`` documents of its ``lang`` hold: ``n`` occurrences, and in ``held`` those by source."""

    def full(held: list[pa.RecordBatch]) -> bool:
        return sum(x.num_rows for x in held) >= COUNTED_ROWS

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, full, ("item",)):
            chunks = batch["item"].dictionary_encode()
            terms = pc.split_pattern_regex(pc.ascii_lower(chunks.dictionary), BETWEEN_TERMS)
            of, terms = pc.list_parent_indices(terms), terms.flatten()
            some = pc.not_equal(terms, "")
            of, terms = of.filter(some).to_numpy(), terms.filter(some)
            # Every row of counts once for each term of its chunk.
            times = np.bincount(of, minlength=len(chunks.dictionary))
            chunk = chunks.indices.to_numpy()
            row = np.repeat(np.arange(len(chunk)), times[chunk])
            ends = np.cumsum(times[chunk])
            term = (np.cumsum(times) - times)[chunk[row]] + np.arange(len(row)) - (ends - times[chunk])[row]
            known = terms.dictionary_encode()
            key = codes(batch["lang"], batch["source"])[row] * len(known.dictionary) + known.indices.to_numpy()[term]
            at, doc, n = fold(key, batch["doc"].to_numpy()[row], batch["n"].to_numpy()[row], least)
            row = pa.array(row[at])
            yield counted(batch["lang"].take(row), batch["source"].take(row), terms.take(pa.array(term[at])), doc, n)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, full, ("lang", "item")):
            key = codes(batch["lang"], batch["item"], batch["source"])
            at, doc, n = fold(key, batch["doc"].to_numpy(), batch["n"].to_numpy(), least)
            # No document is in two sources.
            term = codes(batch["lang"], batch["item"])[at]
            _, term = np.unique(term, return_inverse=True)
            kept = (np.bincount(term, np.where(doc == MANY, least, 1)) >= least)[term]
            at, doc, n = at[kept], doc[kept], n[kept]
            once, doc, n = fold(key[at], doc, n, 1)
            row = pa.array(at[once])
            yield counted(batch["lang"].take(row), batch["source"].take(row), batch["item"].take(row), doc, n)

    terms = together(chunks, "item").mapInArrow(split, COUNTS)
    return together(terms, "lang", "item").mapInArrow(keep, COUNTS).groupBy("lang", F.col("item").alias("term")).agg(
        F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("held"), F.sum("n").alias("n"))


def shares(n: np.ndarray, of: np.ndarray) -> np.ndarray:
    """``UNIT * n / of``, rounded down, for ``n`` up to ``of``; by long division, so that no step leaves 64 bits."""
    out, rest = np.divmod(n, of)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, of)
        out = out * 1000 + digits
    return out


def distances(counts: DataFrame) -> DataFrame:
    """``value``, the distance of source ``own`` from source ``other``, both by their place in ``n`` and ``of``, the share of a term in each."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                of = rows["of"].iat[0]
                sums = total.setdefault(lang, np.zeros((len(of), len(of)), np.int64))
                step = max(1, 1_000_000 // len(of))
                for start in range(0, len(rows), step):
                    p = 1 + shares(np.stack(rows["n"].iloc[start: start + step].to_numpy()), of)
                    for other in range(len(of)):
                        q = p[:, other: other + 1]
                        sums[:, other] += ((p - q) ** 2 // q).sum(axis=0)
        for lang, sums in total.items():
            yield pd.DataFrame({"lang": lang, "own": np.arange(len(sums)), "sums": list(sums)})

    return counts.mapInPandas(add, "lang string, own int, sums array<long>").select(
        "lang", "own", F.posexplode("sums").alias("other", "value"))


def audit_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", top: int = TOP,
                  least: int = DOCUMENTS) -> DataFrame:
    """What sets each source of a language apart: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` gives the distance of a source from each other source of its language, part ``term`` the ``top``
    terms that it uses more than its language does; terms count that ``least`` documents of the language hold. Null languages, sources and texts are read as empty ones. A
    source without terms has its distances too. Repeated rows count each time; an empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for name, c in (("lang", lang), ("source", source), ("text", text))])
    folder = new_run_dir(docs.sparkSession, "source-audit")
    term_counts(chunk_counts(rows, least), least).write.parquet(f"{folder}/terms")
    terms = docs.sparkSession.read.parquet(f"{folder}/terms")

    # As a table, the groups have a known size, so that they are sent to the terms and not the other way round.
    sizes = terms.select("lang", F.explode("held").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    totals = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("total"))
    rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(totals, "lang", "left").fillna(
        0, ["size", "kept", "total"]).coalesce(1).write.parquet(f"{folder}/groups")
    groups = docs.sparkSession.read.parquet(f"{folder}/groups")
    langs = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", (F.col("size") + F.col("kept")).alias("of")))).alias("sources"))

    share = f"1 + cast({UNIT} as decimal(10)) * ({{}} + 1) div ({{}} + kept)"
    by_term = terms.select("lang", "term", "n", F.explode("held").alias("source", "here")).join(groups, ["lang", "source"]).select(
        "lang", "source", "term", F.expr(share.format("here", "size")).alias("p"), F.expr(share.format("n", "total")).alias("q")).where(
        "p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    counts = terms.join(langs, "lang").select("lang", F.expr("transform(sources, s -> coalesce(held[s.source], 0) + 1)").alias("n"),
                                              F.col("sources.of").alias("of"))
    # Zeros keep the pairs of languages without any term.
    none = langs.select("lang", F.posexplode("sources").alias("own", "_"), "sources").select(
        "lang", "own", F.posexplode("sources").alias("other", "_")).select("lang", "own", "other", F.lit(0).cast("long").alias("value"))
    by_pair = (distances(counts).union(none).where("own != other").groupBy("lang", "own", "other").agg(F.sum("value").alias("value"))
               .join(langs.select("lang", "sources"), "lang")
               .select("lang", F.expr("sources[own].source").alias("source"), F.lit("pair").alias("part"),
                       F.expr("sources[other].source").alias("item"), "value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return by_pair.withColumn("rank", F.row_number().over(ranked)).union(
        by_term.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What sets the sources of each language apart, over all documents."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet"))
