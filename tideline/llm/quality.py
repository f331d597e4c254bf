"""Quality scores by attention over the passages of a text.

A text is a bag of passages, and labels say only whether a whole text is good. Every passage is encoded by
how its kinds of characters follow one another and how often its words repeat. Gated attention learns from
the labels how much each passage matters; the passages, weighted so, form one vector, which a logistic output scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.chars import code_points

PASSAGE_WORDS = 60
#: Signs that count apart from one another; of other characters, only the kind counts.
SIGNS = ("\n", ".,;:", "!?", "'\"-", "|", "#$%&*@+=~^<>/\\_")
KINDS = len(SIGNS) + 6
WIDTH = KINDS * KINDS + 4
#: The model is fitted to at most so many labelled texts, none longer than so many characters.
MOST_LABELS, LONGEST_LABELLED = 6000, 50_000


@lru_cache(1)
def character_kinds() -> np.ndarray:
    """The kind of each code point: a group of signs, space, lower and upper case, other letter, digit, or none of these."""

    def kind(c: str) -> int:
        tests = (c.isspace(), c.islower(), c.isupper(), c.isalpha(), c.isdigit())
        return next((k for k, found in enumerate(tests) if found), len(tests))

    kinds = np.fromiter((kind(chr(c)) for c in range(0x110000)), np.int64, 0x110000)
    for k, signs in enumerate(SIGNS):
        kinds[code_points(signs)] = 6 + k
    return kinds


def encode(text: str | None) -> np.ndarray:
    """One row for each passage of a text; a text without words is one passage of zeros."""
    words = (text or "").split(" ")
    rows = np.zeros((-(-len(words) // PASSAGE_WORDS), WIDTH), np.float32)
    if not text:
        return rows
    table = character_kinds()
    for row, start in zip(rows, range(0, len(words), PASSAGE_WORDS), strict=True):
        passage = words[start: start + PASSAGE_WORDS]
        kinds = table[code_points(f" {' '.join(passage)} ")]
        row[:-4] = np.sqrt(np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS) / len(kinds))
        row[-4:] = (len(set(passage)) / len(passage), sum(map(eq, passage[1:], passage)) / len(passage),
                    min(len(kinds) / len(passage), 50) / 10, np.log(len(passage)) / 4)
    return rows


class QualityModel:
    """Gated attention over encoded passages, followed by a logistic output."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, hidden: int, seed: int = 1):
        rnd = np.random.default_rng(seed)
        self.mean, self.spread = mean, spread
        self.tanh, self.gate = (rnd.normal(0, WIDTH ** -0.5, (WIDTH, hidden)).astype(np.float32) for _ in range(2))
        self.attention, self.out = np.zeros(hidden, np.float32), np.zeros(WIDTH, np.float32)
        self.base = np.zeros(1, np.float32)

    def forward(self, rows: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of standardised passages whose bags begin at ``starts``: hidden values, attention, sums of bags and their log-odds."""
        tanh, gate = np.tanh(rows @ self.tanh), 1 / (1 + np.exp(-(rows @ self.gate)))
        heed = (tanh * gate) @ self.attention
        heed = np.exp(heed - np.maximum.reduceat(heed, starts)[bag])
        heed /= np.add.reduceat(heed, starts)[bag]
        sums = np.add.reduceat(rows * heed[:, None], starts)
        return tanh, gate, heed, sums, sums @ self.out + self.base

    def slopes(self, rows: np.ndarray, starts: np.ndarray, bag: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, ...]:
        """How the mean logistic loss grows with each of the learned arrays."""
        tanh, gate, heed, sums, odds = self.forward(rows, starts, bag)
        off = ((1 / (1 + np.exp(-odds)) - good) / len(good)).astype(rows.dtype)
        pull = off[bag] * (rows @ self.out)
        pull = heed * (pull - np.add.reduceat(heed * pull, starts)[bag])
        through = pull[:, None] * self.attention
        return (rows.T @ (through * gate * (1 - tanh ** 2)), rows.T @ (through * tanh * gate * (1 - gate)),
                (tanh * gate).T @ pull, sums.T @ off, off.sum(keepdims=True))

    def fit(self, rows: np.ndarray, sizes: np.ndarray, good: np.ndarray, steps: int = 150, ridge: float = 1e-4) -> None:
        """Learn from all bags in each step, by Adam."""
        starts, bag = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
        rows = (rows - self.mean) / self.spread
        learned = (self.tanh, self.gate, self.attention, self.out, self.base)
        speed, size = [np.zeros_like(x) for x in learned], [np.zeros_like(x) for x in learned]
        for step in range(1, steps + 1):
            for x, slope, v, s in zip(learned, self.slopes(rows, starts, bag, good), speed, size, strict=True):
                slope = slope + ridge * x
                v += 0.1 * (slope - v)
                s += 0.01 * (slope ** 2 - s)
                x -= 0.03 * (v / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)

    def score(self, text: str | None) -> float:
        rows = (encode(text) - self.mean) / self.spread
        odds = self.forward(rows, np.zeros(1, np.int64), np.zeros(len(rows), np.int64))[-1][0]
        return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  most_labels: int = MOST_LABELS, longest: int = LONGEST_LABELLED, hidden: int = 16) -> QualityModel:
    """A model of the labelled texts, at most ``most_labels`` of them, picked by a hash of the key.

    Rows with a null key, text or label teach nothing; of several labels the highest counts. Without labels every text scores 0.5.
    """
    known = labels.where(f"{key} is not null and {label} is not null").groupBy(F.col(key).alias("key")).agg(F.max(label).alias("good"))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(f"length(text) <= {longest}")
    picked = known.join(texts.select("key").distinct(), "key").orderBy(F.xxhash64("key"), "key").limit(most_labels)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [encode(x) for x in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "good": batch["good"], "size": [len(x) for x in rows], "rows": [x.tobytes() for x in rows]})

    kind = docs.schema[key].dataType.simpleString()
    found = (texts.join(F.broadcast(picked), "key").select("key", F.col("good").cast("double").alias("good"), "text")
             .mapInPandas(each, f"key {kind}, good double, size int, rows binary").toPandas().sort_values(["key", "rows"]))
    if found.empty:
        return QualityModel(np.zeros(WIDTH, np.float32), np.ones(WIDTH, np.float32), hidden)
    rows = np.frombuffer(b"".join(found["rows"]), np.float32).reshape(-1, WIDTH)
    model = QualityModel(rows.mean(axis=0), rows.std(axis=0) + np.float32(0.01), hidden)
    model.fit(rows, found["size"].to_numpy(), (found["good"] > 0).to_numpy(np.float32))
    return model


def quality(text: Column, model: QualityModel) -> Column:
    """A score from 0 to 1, the higher the likelier a good text; null and empty texts are scored as texts without words."""
    shared = model

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.score(x) for x in batch], dtype="float64")

    each.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(each, "double")(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality(F.col("text"), model).alias("score")).select(
        "*", (F.col("score") >= 0.3).cast("int").alias("predicted"))
