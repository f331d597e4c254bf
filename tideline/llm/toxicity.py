"""Toxicity scores that see through disguised spelling.

A word written with digits or signs for letters (``1d10t``), spaced out (``i d i o t``) or
stretched (``idiooot``) is a noisy copy of a plain one. Each of its characters could stand for
several letters or for none, and each separator for a word break or none; Viterbi decoding picks the path through these choices that is
likeliest under a character trigram model of the corpus. The plain and the restored words of
a text are then scored by markers: words and beginnings of words that labelled toxic documents
hold far more often than clean ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.chars import Words, code_points, mix

#: Letters that a digit or sign can stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "*": "aeiou"}
SPACED = re.compile(r"(?<!\w)(?:\w[ .\-_*]{1,2}){2,}\w(?!\w)")
WORD, STRETCHED = re.compile(r"\w+"), re.compile(r"([^\W\d_])\1\1")
SEPARATORS = frozenset(" .-_*")
ENDS = ".,;:!?\"'()[]{}*#%&$-_…»«"
#: Log-probabilities of a replaced letter, and of a sign, digit or repeated letter that stands for nothing.
REPLACED, SILENT_SIGN, SILENT_DIGIT, SILENT_REPEAT = -1.0, -0.5, -12.0, -2.0
LETTERS = 28
#: Markers are counted in 2**MARKER_BITS buckets: whole words and their first 4, 5 and 6 letters.
MARKER_BITS = 22
PREFIXES = (4, 5, 6)
#: A marker that occurs so many times in a text is a marker of its own.
OFTEN = (2, 3, 5, 8)


@lru_cache(1)
def letter_classes() -> np.ndarray:
    """For each code point: 1 to 26 for a to z, 27 for any other letter, 0 for the rest."""
    out = np.fromiter((27 * chr(c).isalpha() for c in range(0x110000)), np.int32, 0x110000)
    out[97:123] = np.arange(1, 27)
    return out


def letter_trigrams(text: str) -> np.ndarray:
    c = letter_classes()[code_points(f"  {text.lower()} ")]
    return (c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:]


def markers(text: str) -> np.ndarray:
    """Buckets of the words and word beginnings of a text; those that occur often have further ones."""
    words = Words(text)
    found, times = np.unique(np.concatenate([words.hashes(), *[words.prefixes(n) for n in PREFIXES]]), return_counts=True)
    found = np.concatenate([found, *[mix(found[times >= n] + np.uint64(n)) for n in OFTEN]])
    return np.unique(found >> np.uint64(64 - MARKER_BITS)).astype(np.int64)


class ToxicityModel:
    """``spelling``: counts of letter trigrams; ``weight``: log-odds that each marker bucket adds to those of ``base``."""

    def __init__(self, spelling: np.ndarray, bucket: np.ndarray, weight: np.ndarray, base: float):
        pairs = spelling.reshape(-1, LETTERS)
        self.log_p = np.log((pairs + 0.1) / (pairs.sum(axis=1, keepdims=True) + 0.1 * LETTERS)).ravel()
        self.bucket, self.weight, self.base = bucket, weight, base
        self._restored: dict[str, str] = {}

    def restore(self, noisy: str) -> str:
        """The likeliest plain word behind a noisy one, or words if it has separators."""
        if (known := self._restored.get(noisy)) is not None:
            return known
        classes = letter_classes()
        paths = {(0, 0): (0.0, ())}  # the text of a path is a chain of (what comes before, last character)
        for sign in noisy:
            new: dict[tuple[int, int], tuple[float, tuple]] = {}
            plain = sign.isalpha()
            choices = [(sign, 0.0)] if plain else [(x, REPLACED) for x in LOOKALIKES.get(sign, "")]
            if sign in SEPARATORS:
                choices.append((" ", 0.0))
            for (a, b), (score, word) in paths.items():
                steps = [((b, int(classes[ord(x)])), x, cost) for x, cost in choices if x != " " or b]
                if not plain:
                    steps.append(((a, b), "", SILENT_DIGIT if sign.isalnum() else SILENT_SIGN))
                elif word and word[1] == sign:
                    steps.append(((a, b), "", SILENT_REPEAT))
                for state, x, cost in steps:
                    value = score + cost + (self.log_p[(a * LETTERS + b) * LETTERS + state[1]] if x else 0.0)
                    if state not in new or value > new[state][0]:
                        new[state] = value, (word, x) if x else word
            paths = new
        word = max(((score + self.log_p[(a * LETTERS + b) * LETTERS], word) for (a, b), (score, word) in paths.items()),
                   key=lambda x: x[0])[1]
        letters = []
        while word:
            word, x = word
            letters.append(x)
        best = "".join(reversed(letters)).strip()
        if len(self._restored) > 100_000:
            self._restored.clear()
        self._restored[noisy] = best
        return best

    def disguised(self, text: str) -> dict[str, str]:
        """The words of a text that are not spelled plainly, each with its restored form."""
        text = text.lower()
        noisy = {x for x in (y.rstrip(ENDS).lstrip("\"'([{#%&-_.") for y in set(text.split()) if not y.isalpha())
                 if not x.isalpha() and any(map(str.isalpha, x))}
        noisy.update(SPACED.findall(text))
        codes = code_points(text)
        if ((codes[:-2] == codes[1:-1]) & (codes[1:-1] == codes[2:])).any():
            noisy.update(x for x in WORD.findall(text) if STRETCHED.search(x))
        return {x: self.restore(x) for x in noisy}

    def score(self, text: str | None) -> tuple[float, dict[str, str]]:
        if not text or not len(self.bucket):
            return 0.0, {}
        restored = self.disguised(text)
        found = markers(f"{text} {' '.join(restored.values())}")
        at = np.minimum(np.searchsorted(self.bucket, found), len(self.bucket) - 1)
        return float(1 / (1 + np.exp(-self.base - self.weight[at[self.bucket[at] == found]].sum()))), restored


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   most_labels: int = 200_000) -> ToxicityModel:
    """Spelling from all texts; markers from labelled texts, at most ``most_labels`` of them, picked by a hash of the key.

    A marker counts if its share of toxic texts is too high for chance, given how many markers
    there are to choose from; a logistic regression on the same texts weighs the markers that do. Rows with a null key or label teach nothing. Without toxic labels
    every text scores 0.
    """
    sample = (labels.where(f"{key} is not null and {label} is not null").groupBy(key).agg(F.max(label).alias("toxic"))
              .orderBy(F.xxhash64(key), key).limit(most_labels).toPandas().sort_values(key))
    ids, toxic = sample[key].to_numpy(), sample["toxic"].to_numpy() > 0
    taught = docs.sparkSession.sparkContext.broadcast((ids, toxic))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, toxic = taught.value
        spelling = np.zeros(LETTERS ** 3, np.int64)
        seen = np.zeros((2, 1 << MARKER_BITS), np.int32)
        for batch in batches:
            at = np.searchsorted(ids, batch["key"]) if len(ids) else np.zeros(len(batch), int)
            for words, k, one in zip(batch["text"], at, batch["key"], strict=True):
                spelling += np.bincount(letter_trigrams(words), minlength=LETTERS ** 3)
                if k < len(ids) and ids[k] == one:
                    seen[int(toxic[k]), markers(words)] += 1
        gram = np.flatnonzero(spelling)
        yield pd.DataFrame({"marker": False, "bucket": gram, "clean": spelling[gram], "toxic": 0})
        found = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"marker": True, "bucket": found, "clean": seen[0, found], "toxic": seen[1, found]})

    rate = (toxic.sum() + 1) / (len(ids) + 2)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null and text is not null")
    counts = (rows.mapInPandas(count, "marker boolean, bucket int, clean long, toxic long")
              .groupBy("marker", "bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where(F.expr(f"not marker or toxic >= 3 and toxic > {2 * rate} * (toxic + clean)")).toPandas())
    spelling = np.zeros(LETTERS ** 3)
    grams = counts[~counts["marker"]]
    spelling[grams["bucket"]] = grams["clean"]
    found = counts[counts["marker"]].sort_values("bucket")
    n = (found["toxic"] + found["clean"]).to_numpy(float)
    share = np.minimum(found["toxic"].to_numpy() / n, 1 - 1e-9)
    surprise = 2 * n * (share * np.log(share / rate) + (1 - share) * np.log((1 - share) / (1 - rate)))
    bucket = found["bucket"].to_numpy()[surprise > 2 * np.log(1 << MARKER_BITS)]

    def active(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, toxic = taught.value
        for batch in batches:
            at = np.minimum(np.searchsorted(ids, batch["key"]), len(ids) - 1)
            known = ids[at] == batch["key"]
            yield pd.DataFrame({"toxic": toxic[at[known]], "held": [
                np.flatnonzero(np.isin(bucket, markers(x))) for x in batch["text"][known]]})

    if not len(bucket):
        return ToxicityModel(spelling, bucket, np.empty(0), 0.0)
    texts = (rows.mapInPandas(active, "toxic boolean, held array<int>")
             .groupBy("held").agg(F.sum(F.col("toxic").cast("int")).alias("toxic"), F.count("*").alias("n")).toPandas())
    weight, base = fit_logistic(texts["held"].tolist(), texts["toxic"].to_numpy(float), texts["n"].to_numpy(float), len(bucket))
    return ToxicityModel(spelling, bucket, weight, base)


def fit_logistic(held: list[np.ndarray], toxic: np.ndarray, n: np.ndarray, width: int, ridge: float = 0.03,
                 steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights of features and the intercept; row i stands for ``n[i]`` texts with the features ``held[i]``."""
    row = np.repeat(np.arange(len(held)), [len(x) for x in held])
    column = np.concatenate([np.asarray(x, np.int64) for x in held])
    w, speed, size = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):  # Adam, with all texts in each step
        off = n / (1 + np.exp(-np.bincount(row, w[column], len(held)) - w[-1])) - toxic
        slope = np.append(np.bincount(column, off[row], width) + ridge * w[:-1], off.sum())
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        w -= 0.05 * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-9)
    return w[:-1], float(w[-1])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """``score`` from 0 to 1 and ``restored``, the disguised words of the text with their plain forms.

    Null, empty and wordless texts score 0.
    """
    shared = model

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([shared.score(x) for x in batch], columns=["score", "restored"])

    judge.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(judge, "score double, restored map<string,string>")(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"))
