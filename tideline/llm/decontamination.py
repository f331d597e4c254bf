"""Benchmark items that occur in documents, with up to a share of their characters changed.

Pigeonhole edit matching: an item with a budget of k edits is cut into k + 1 pieces, so at least
one piece of any copy within the budget is unchanged. An automaton finds all pieces of all items
in one pass over a text; around each hit, Myers' bit-parallel algorithm gives the least number of
edits between the item and any part of the text.

Letters and digits are compared, in lower case, with one space between words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Share of an item's characters that may be inserted, deleted or replaced.
EDITS = 0.08
#: Items are matched in blocks of this size, which bounds the automaton that each task holds.
BLOCK = 20_000
WORD = re.compile(r"[^\W_]+")

Item = tuple[int, str]


def plain(text: str | None) -> str:
    """The words of a text in lower case, with one space between them."""
    return " ".join(WORD.findall((text or "").lower()))


def least_edits(item: str, text: str) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into any part of ``text``, and where the first such part ends."""
    masks: dict[str, int] = {}
    for k, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << k
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = every, 0, len(item)
    best = (edits, 0)
    for k, c in enumerate(text, 1):
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (every & ~(diagonal | up)), up & diagonal
        if rise & last:
            edits += 1
        elif fall & last:
            edits -= 1
            if edits < best[0]:
                best = edits, k
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | (every & ~(diagonal | rise)), rise & diagonal
    return best


class Matcher:
    """Finds a block of items, given in plain form, in plain texts."""

    def __init__(self, items: list[Item], edits: float):
        # With the spaces around it, an item is only found as whole words.
        self.items, self.budget = [(n, f" {x} ") for n, x in items], [int(len(x) * edits) for _, x in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, ((_, item), budget) in enumerate(zip(self.items, self.budget, strict=True)):
            cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(item[start:end], []).append((n, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """Each item found, with its fewest edits and where that copy ends in the plain text."""
        text, found, tried = f" {plain(text)} ", {}, set()
        for at, places in self.automaton.iter(text):
            for n, end in places:
                budget, item = self.budget[n], self.items[n][1]
                start = at + 1 - end
                # Hits of one copy lie at nearly the same start; the window holds every copy that starts near it.
                slot = start // (budget + 1)
                if (n, slot) in tried or found.get(n, (1,))[0] == 0:
                    continue
                tried.add((n, slot))
                low = max(0, slot * (budget + 1) - budget)
                edits, stop = least_edits(item, text[low: (slot + 1) * (budget + 1) + len(item) + budget])
                if edits <= budget and edits < found.get(n, (budget + 1,))[0]:
                    found[n] = edits, low + stop
        return [(self.items[n][0], edits, max(0, end - 2)) for n, (edits, end) in found.items()]


@lru_cache(2)
def matcher(block: Broadcast, edits: float) -> Matcher:
    return Matcher(block.value, edits)


def item_blocks(items: DataFrame, key: str = "item_id", text: str = "text", size: int = BLOCK) -> Iterator[list[Item]]:
    """The items in plain form, in blocks of at most ``size``; items without a key or without words are left out."""
    block: list[Item] = []
    for one, words in items.select(key, text).where(f"{key} is not null").toLocalIterator():
        if words := plain(words):
            block.append((one, words))
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def contained_items(text: Column, block: Broadcast, edits: float = EDITS) -> Column:
    """The items of one block in each text: ``item_id``, ``edits`` and ``end``; none in null and empty texts."""

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"item_id": n, "edits": e, "end": z} for n, e, z in matcher(block, edits).find(x)] for x in batch],
                            dtype=object)

    find.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(find, "array<struct<item_id:long,edits:int,end:int>>")(text)


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", edits: float = EDITS) -> DataFrame:
    """One row for each row of ``docs`` and item in it: ``key``, ``item_id``, ``edits`` and ``end``."""
    share = docs.sparkSession.sparkContext.broadcast
    found = [docs.select(key, F.inline(contained_items(F.col(text), share(block), edits))) for block in item_blocks(items)]
    none = docs.select(key, F.lit(0).cast("long").alias("item_id"), F.lit(0).alias("edits"), F.lit(0).alias("end")).limit(0)
    return reduce(DataFrame.unionAll, found) if found else none


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text", edits: float = EDITS) -> DataFrame:
    """The rows of ``docs`` that hold no item."""
    for block in item_blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        docs = docs.where(F.size(contained_items(F.col(text), shared, edits)) == 0)
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, with the number of edits."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
