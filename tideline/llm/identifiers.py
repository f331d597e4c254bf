"""Personal identifiers in text: exact rules for common kinds, and contexts that reveal others.

The rules find e-mail addresses, IP addresses, payment cards and phone numbers. These seeds
then teach contexts: the words around an identifier, such as "call me at ...". Values and
contexts form a graph that Spark scores in a few rounds: a context is trusted by the share of
its values that are trusted, and a value by its best context. Values in trusted contexts are seeds
of the next round. Trusted contexts finally mark the values that no rule knows. Spans are counted in code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.chars import Words
from tideline.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What may be an identifier: at least five characters without a space, with a digit or an @ among them.
VALUE, TELLING = re.compile(r"[^\s\"'=,;<>()\[\]{}]{5,}"), re.compile(r"[0-9@]")
#: What redacted text says instead of a value that only its context reveals.
REVEALED = "id"
CONTEXT = 48
#: A context must be seen with so many different seeds, and so large a share of its values must be trusted.
SUPPORT, TRUST, ROUNDS = 5, 0.8, 3

Span = tuple[str, int, int]
FOUND = ("base array<struct<kind:string,start:int,end:int>>, "
         "seen array<struct<kind:string,start:int,end:int,value:long,contexts:array<long>>>")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (int(x) * 2 for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (found := DOMAIN.match(text, at)):
            end = found.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def addresses(text: str) -> Iterator[Span]:
    for chain in DOTTED.finditer(text):
        start, parts = chain.start(), chain.group().split(".")
        for k in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[k: k + 4])) + 3
            if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in parts[k: k + 4]):
                yield "ip", start, end
            start = end + 1


def numbers(text: str) -> Iterator[Span]:
    for found in DIGITS.finditer(text):
        digits = found.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *found.span()
    if "+" in text:
        for found in PHONE.finditer(text):
            if 8 <= sum(x.isdigit() for x in found.group()) <= 15:
                yield "phone", *found.span()


def scan(text: str | None) -> tuple[list[Span], list[tuple]]:
    """The identifiers that the rules find, and every value with its contexts; empty for null and empty texts."""
    if not text:
        return [], []
    base = [*emails(text), *addresses(text), *numbers(text)]
    ends = sorted((start, end, kind) for kind, start, end in base)
    seen, covered, k = [], 0, 0
    loose = [x.span() for x in VALUE.finditer(text) if TELLING.search(x.group())]
    for start, end in sorted(loose + [(a, b) for a, b, _ in ends]):
        while k < len(ends) and ends[k][1] <= start:
            k += 1
        kind = next((x[2] for x in ends[k: k + 4] if x[:2] == (start, end)), None)
        if kind is None and (start < covered or k < len(ends) and ends[k][0] < end):
            continue
        covered = max(covered, end)
        before = Words(text[max(0, start - CONTEXT): start]).hashes()[-2:].tolist()
        after = Words(text[end: end + CONTEXT]).hashes()[:1].tolist()
        if len(before) < 2:
            continue
        contexts = [before[0] * 3 + before[1], *(before[1] * 5 + x for x in after)]
        seen.append((kind, start, end, Words(text[start:end]).whole(), [signed(x) for x in contexts]))
    return base, seen


def signed(x: int) -> int:
    """The last 64 bits of a number as Spark's long."""
    x &= (1 << 64) - 1
    return x - (1 << 64) if x >= 1 << 63 else x


def scanned(text: Column) -> Column:
    """:func:`scan` over a column."""

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([scan(x) for x in batch], columns=["base", "seen"])

    each.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(each, FOUND)(text)


def trusted_contexts(seen: DataFrame, support: int = SUPPORT, trust: float = TRUST, rounds: int = ROUNDS) -> DataFrame:
    """``context`` and the ``kind`` it reveals, from rows of ``context``, ``value`` and ``kind`` (null: no rule knows it)."""
    edges = seen.groupBy("context", "value").agg(F.max("kind").alias("kind")).withColumn(
        "known", F.col("kind").isNotNull().cast("double")).checkpoint()
    trusts = None
    for k in range(rounds):
        trusts = edges.groupBy("context").agg(
            (F.sum("known") / (F.count("*") + 1)).alias("trust"), F.count("kind").alias("seeds"),
            F.mode("kind", True).alias("kind")).where(F.col("seeds") >= support)
        if k < rounds - 1:
            values = edges.where("kind is null").select("context", "value").join(trusts, "context").groupBy("value").agg(
                F.max(F.struct("trust", "kind")).alias("gained"))
            edges = edges.join(values, "value", "left").select(
                "context", "value", F.coalesce("kind", F.when(F.col("gained.trust") >= trust, F.col("gained.kind"))).alias("kind"),
                F.greatest("known", F.coalesce("gained.trust", F.lit(0.0))).alias("known"))
    return trusts.where(F.col("trust") >= trust).select("context", F.col("kind").alias("revealed"))


def find_identifiers(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without their text, with ``base``: spans by rule, and ``added``: spans revealed by context.

    Null and empty texts have no spans; repeated rows are treated alike. An added span never
    overlaps one found by rule. Columns ``base``, ``seen`` and ``added`` of ``docs`` are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.withColumn("__found", scanned(F.col(text))).drop(text, "base", "seen", "added").select("*", "__found.*").drop("__found").checkpoint()
    rows = rows.withColumn("__row", F.monotonically_increasing_id())
    seen = rows.select("__row", F.explode("seen").alias("at")).select("__row", "at.*").withColumn(
        "context", F.explode("contexts"))
    contexts = trusted_contexts(seen)
    added = (seen.where("kind is null").join(contexts, "context")
             .groupBy("__row", "start", "end").agg(F.min("revealed").alias("kind"))
             .groupBy("__row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added")))
    return rows.join(added, "__row", "left").withColumn("added", F.coalesce("added", F.array())).drop("__row", "seen")


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, by kind in the order of ``KINDS`` and then by start."""
    order = F.array(*map(F.lit, KINDS))
    sorted_spans = F.array_sort(F.transform(spans, lambda x: F.struct(
        F.array_position(order, x["kind"]).alias("place"), x["start"].alias("start"), x["end"].alias("end"))))
    return F.array_join(F.transform(sorted_spans, lambda x: F.concat_ws(
        ":", F.get(order, x["place"].cast("int") - 1), x["start"], x["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""

    def each(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for one, found in zip(texts, spans, strict=True):
            if one is None or found is None or not len(found):
                out.append(one)
                continue
            parts, last = [], 0
            for start, end, kind in sorted((x["start"], x["end"], x["kind"]) for x in found):
                if start >= last:
                    parts += [one[last:start], f"<{kind}>"]
                last = max(last, end)
            out.append("".join([*parts, one[last:]]))
        return pd.Series(out, dtype=object)

    each.__annotations__ = {"texts": pd.Series, "spans": pd.Series, "return": pd.Series}
    return F.pandas_udf(each, "string")(text, spans)


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers of every document: counts by kind, a digest of the spans found by rule, and all spans."""
    found = find_identifiers(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(base, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"), F.size("added").alias("n_added"))


def redact_identifiers(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows of ``docs`` with every identifier in their text replaced by its kind."""
    rows = docs.withColumn("__digest", F.xxhash64(text))
    found = (find_identifiers(rows.select(F.col(key).alias("__key"), "__digest", text), text)
             .select("__key", F.col("__digest").alias("__same"), F.concat("base", F.expr(
                 f"transform(added, x -> named_struct('kind', '{REVEALED}', 'start', x.start, 'end', x.end))")).alias("__spans"))
             .where(F.size("__spans") > 0).dropDuplicates(["__key", "__same"]))
    return (rows.join(found, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__digest") == F.col("__same")), "left")
            .withColumn(text, redact(F.col(text), F.col("__spans"))).select(docs.columns))
