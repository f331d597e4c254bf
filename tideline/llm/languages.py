"""Language identification by mixture inference.

A document is seen as a blend of languages: each of its character trigrams was drawn from
one of them. Expectation-maximisation estimates the shares of a set of languages, and a
further language joins the set only if it raises the likelihood by more than a penalty.
The trigram counts are summed over all labelled documents; they fill a table of
``BUCKETS`` counts a language, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.chars import code_points, letters

BUCKETS = 1 << 14
#: Log-likelihood that one more language must gain, for each doubling of the text's length.
PENALTY = 2.0
#: Trigrams overlap, so a character adds evidence about three times.
OVERLAP = 3.0
UNDETERMINED = "und"
RESULT = "lang string, score double, fits boolean, shares map<string,double>"


def trigrams(text: str) -> np.ndarray:
    """Bucket of each character trigram; digits and signs count as spaces. Empty if there is no letter."""
    codes = code_points(f" {text.lower()} ")
    found = letters()[codes]
    if not found.any():
        return np.empty(0, np.int64)
    codes = np.where(found, codes, np.uint32(32))
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
    return (mixed * np.uint32(0xC2B2AE3D) >> np.uint32(18)).astype(np.int64)


class LanguageModel:
    """Trigram probabilities of the languages, and the inference over them."""

    def __init__(self, langs: list[str], counts: np.ndarray):
        self.langs = langs
        self.p = ((counts + 0.5) / (counts.sum(axis=0) + 0.5 * BUCKETS)).astype(np.float64)

    def shares(self, p: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
        """The shares under which trigrams of likelihoods ``p``, seen ``n`` times, are likeliest."""
        share = np.full(p.shape[1], 1 / p.shape[1])
        for _ in range(50):
            each = p * share
            new = (n / each.sum(axis=1)) @ each / n.sum()
            done = np.abs(new - share).max() < 1e-3
            share = new
            if done:
                break
        return share, float(n @ np.log(p @ share)) / OVERLAP

    def infer(self, text: str | None) -> tuple[str, float, bool, dict[str, float]]:
        grams = trigrams(text or "")
        if not len(grams) or not self.langs:
            return UNDETERMINED, 0.0, False, {}
        counts = np.bincount(grams, minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        n, p = counts[seen].astype(np.float64), self.p[seen]
        alone = n @ np.log(p) / OVERLAP
        chosen = [int(alone.argmax())]
        share, best = np.ones(1), float(alone.max())
        sure = 1 / np.exp(np.maximum(alone - best, -700)).sum()
        while len(chosen) < len(self.langs):
            # The likelihood rises along a language only where this mean ratio exceeds 1.
            slope = (n / (p[:, chosen] @ share)) @ p / n.sum()
            slope[chosen] = 0
            if slope.max() <= 1:
                break
            more = [*chosen, int(slope.argmax())]
            new, value = self.shares(p[:, more], n)
            if value - best <= PENALTY * np.log2(n.sum() + 1):
                break
            chosen, share, best = more, new, value
        top = int(share.argmax())
        fits = best * OVERLAP > -n.sum() * np.log(BUCKETS)
        return self.langs[chosen[top]], float(min(1, share[top] * (sure if len(chosen) == 1 else 1))), bool(fits), {
            self.langs[k]: float(s) for k, s in zip(chosen, share, strict=True)}


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Trigram counts of each language over all rows whose ``lang`` is not null."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for words, name in zip(batch["text"], batch["lang"], strict=True):
                total.setdefault(name, np.zeros(BUCKETS, np.int64))
                total[name] += np.bincount(trigrams(words), minlength=BUCKETS)
        for name, counts in total.items():
            gram = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": name, "gram": gram, "n": counts[gram]})

    rows = (docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
            .mapInPandas(count, "lang string, gram int, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS, len(langs)))
    counts[rows["gram"], rows["lang"].map({x: k for k, x in enumerate(langs)})] = rows["n"]
    return LanguageModel(langs, counts)


def language_mixture(text: Column, model: LanguageModel) -> Column:
    """The languages of a text.

    Gives ``lang`` (that with the largest share), ``score`` (its share, times its posterior
    where it is the only one), ``shares`` of all chosen languages, and ``fits``: whether the
    model explains the text better than chance. Null, empty and letterless texts are ``und``
    with score 0 and don't fit; so is every text if no labelled document was learned from.
    """

    def infer(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([model.infer(x) for x in batch], columns=["lang", "score", "fits", "shares"])

    infer.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(infer, RESULT)(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = learn_languages(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language_mixture(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.shares")
