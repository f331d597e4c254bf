"""Classes of near-duplicate documents by ProbMinHash, banding and exact verification.

A text is its set of runs of five words, each weighing more the more often it occurs. Every run
sends points into a row of registers as a Poisson process with its weight as rate; a register
keeps the run whose point came first. Two texts agree in a register with the probability Jaccard
similarity of their weighted runs. Generating stops at the time by which every register is
filled, so most runs cost one hash.

Texts that agree in a whole band of registers are compared by the Jaccard similarity of their runs.
Equal texts count as one throughout, and in each of the first steps a text is only compared with one
pivot of its band. Where that leaves texts of a band in different classes, those outside the largest class are
compared with those of its texts that they share most bands with. So a large group of copies never costs all its pairs. Of what is
still apart then, all texts that can be similar are compared, found by their rarest runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.chars import BASE, Words, mix
from tideline.session import new_run_dir

RUN = 5
SIMILARITY = 0.8
#: Texts of similarity 0.8 agree in none of the bands in about one of 20,000 cases.
BANDS, ROWS = 25, 5
#: The first step looks at so many bands, which joins most copies; the others are left with what is still apart.
FIRST_BANDS = 5
#: Steps in all, and with how many others a text is compared in each of the later ones.
STEPS, CLOSEST = 5, 3
#: Allowance for rounding where two sides of a bound may be equal.
EVEN = 1e-6


def registers(items: np.ndarray, weight: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The item of the first point in each register, for distinct ``items`` with their rates."""
    end = size * (np.log(size) + 3) / weight.sum()
    while True:
        item, rate, time, step = items, weight, np.zeros(len(items)), 0
        times, places, owners = [], [], []
        while len(item):
            # The next points of every run that is not yet past the end, several at once where few are left.
            steps = np.arange(step, step := step + max(1, 2048 // len(item)), dtype=np.uint64)
            state = mix(item[:, None] + steps * np.uint64(BASE))
            wait = -np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)) / rate[:, None]
            points = time[:, None] + np.cumsum(wait, axis=1)
            run, point = np.nonzero(points <= end)
            times.append(points[run, point])
            places.append(mix(state[run, point] + np.uint64(1)) % np.uint64(size))
            owners.append(item[run])
            early = points[:, -1] <= end
            item, rate, time = item[early], rate[early], points[early, -1]
        places = np.concatenate(places).astype(np.int64)
        if np.count_nonzero(np.bincount(places, minlength=size)) == size:
            break
        end *= 2
    latest_first = np.argsort(-np.concatenate(times), kind="stable")
    first = np.zeros(size, np.uint64)
    first[places[latest_first]] = np.concatenate(owners)[latest_first]
    return first


def sketch(text: str | None) -> tuple[int | None, np.ndarray, np.ndarray]:
    """Fingerprint of the words of a text, its distinct runs (32 bits each) and its bands; nothing for a text without words."""
    words = Words(text)
    if not len(words):
        return None, np.empty(0, np.int32), np.empty(0, np.int64)
    runs, times = np.unique(words.shingles(RUN), return_counts=True)
    rows = registers(runs, 1 + np.log(times)).reshape(BANDS, ROWS)
    band = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        band = mix(band * np.uint64(BASE) + rows[:, k])
    return words.whole(), np.unique(runs.astype(np.uint32).view(np.int32)), band.view(np.int64)


def sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``words`` (fingerprint), ``runs`` and ``bands`` of every row."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch[start: start + 1000]
                found = [sketch(x) for x in part["text"]]
                yield pd.DataFrame({"key": part["key"].array, "words": pd.array([x[0] for x in found], "Int64"),
                                    "runs": [x[1] for x in found], "bands": [x[2] for x in found]})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        each, f"key {kind}, words long, runs array<int>, bands array<long>")


def stored(frame: DataFrame, name: str = "near-duplicates") -> DataFrame:
    """The same rows as a table, whose size is known when they are joined: small ones are then not shuffled."""
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node that links ``a``-``b`` connect it with, in ``component``."""
    near = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    found = stored(near.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).withColumn(
        "component", F.least("node", "component")))
    while True:
        seen = near.join(found.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("seen"))
        lower = found.join(seen, "node").select("node", F.least("component", "seen").alias("next"), "component")
        ahead = found.select(F.col("node").alias("next"), F.col("component").alias("ahead"))
        new = stored(lower.join(ahead, "next").select("node", F.least("next", "ahead").alias("next"), "component"))
        found = new.select("node", F.col("next").alias("component"))
        if new.where("next != component").isEmpty():
            return found


def similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``-``b`` whose texts share at least ``similarity`` of their runs."""
    left = texts.select(F.col("words").alias("a"), F.col("runs").alias("runs_a"))
    right = texts.select(F.col("words").alias("b"), F.col("runs").alias("runs_b"))
    both = F.size(F.array_intersect("runs_a", "runs_b"))
    return pairs.join(left, "a").join(right, "b").where(
        both >= F.lit(similarity) * (F.size("runs_a") + F.size("runs_b") - both)).select("a", "b")


def sharing_rare_runs(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``-``b`` of different ``component`` that can be similar: all that are, and few others.

    Put the runs of each text in order, rarest first. The first run that two similar texts share stands so far
    ahead in both that enough runs follow it. In a crowd of edited copies the common runs come last,
    so a text with too many edits of its own meets none of the others.
    """
    rows = texts.select("words", "component", F.size("runs").alias("size"), F.explode("runs").alias("run"))
    ordered = Window.partitionBy("words").orderBy("n", "run")
    ahead = stored(rows.join(rows.groupBy("run").agg(F.count("*").alias("n")).where("n > 1"), "run", "left").withColumn(
        "n", F.coalesce("n", F.lit(1))).withColumn("left", F.col("size") - F.row_number().over(ordered) + 1).where(
        (F.col("n") > 1) & (F.col("left") >= F.lit(similarity) * F.col("size") - EVEN)).drop("n"))
    # Within a run, the texts of its largest class are only met by those of the others.
    largest = ahead.groupBy("run", "component").agg(F.count("*").alias("n")).groupBy("run").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("classes")).where("classes > 1")
    a, b = ahead.join(largest, "run").where("component != largest").alias("a"), ahead.alias("b")
    following, sizes = F.least("a.left", "b.left"), F.col("a.size") + F.col("b.size")
    return a.join(b, (F.col("a.run") == F.col("b.run"))
                  & ((F.col("b.component") == F.col("largest")) | (F.col("a.component") < F.col("b.component")))
                  & (following * F.lit(1 + similarity) >= F.lit(similarity) * sizes - EVEN)).select(
        F.col("a.words").alias("a"), F.col("b.words").alias("b"))


def met_in_bands(placed: DataFrame, step: int) -> DataFrame:
    """Pairs ``a``-``b`` of different ``component``: each text with one pivot of every band."""
    pivots = placed.groupBy("band").agg(F.min(F.struct(F.xxhash64("words", F.lit(step)), "words", "component")).alias("pivot"))
    return placed.join(pivots, "band").where("component != pivot.component").select(F.col("pivot.words").alias("a"), F.col("words").alias("b"))


def closest_outside(placed: DataFrame, step: int) -> DataFrame:
    """Pairs ``a``-``b`` of different ``component``, at most ``CLOSEST`` for each text ``b``.

    Two bands together bring closer texts together than one, and other two in each ``step``. Where several components meet, the texts
    outside the largest are compared with one of its texts, those first that they meet most often. So the number of
    pairs grows with the texts, not with the square of a crowd.
    """
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    apart = placed.join(split.select("band"), "band").groupBy("words", "component").agg(
        F.sort_array(F.collect_list(F.struct("place", "band"))).alias("bands"))
    both = F.explode(F.expr(f"transform(bands, (x, at) -> xxhash64(x, bands[(at + {step}) % size(bands)]))"))
    met = apart.select("words", "component", both.alias("met"))
    largest = (met.groupBy("met", "component").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("words", "met"), "words")).alias("pivot"))
               .groupBy("met").agg(F.max(F.struct("n", "component", "pivot")).alias("largest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    often = met.join(largest, "met").where("component != largest.component").groupBy(
        F.col("largest.pivot.words").alias("a"), F.col("words").alias("b")).agg(F.count("*").alias("n"))
    first = Window.partitionBy("b").orderBy(F.desc("n"), "a")
    return often.withColumn("place", F.row_number().over(first)).where(F.col("place") <= CLOSEST).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                    exhaustive: bool = True) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``class_id`` (the smallest key of its class) and ``class_size`` in rows.

    Rows are of one class if links of at least ``similarity`` connect them. Case and punctuation
    do not count. A text of fewer than five words is a single run. Texts without words are
    alone in their class, whose id is their own key. In a crowd of texts just short of similar, comparing each with its closest
    ones only would miss a few links; a last step meets all that can be similar, at a cost that grows with the square
    of such a crowd. Without ``exhaustive`` it is left out.
    """
    rows = stored(sketches(docs, key, text))
    bands = rows.where("words is not null").groupBy("words").agg(F.first("bands").alias("bands")).select(
        "words", F.posexplode("bands").alias("place", "band"))
    several = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    shared = stored(bands.join(several, "band"))
    # Only the runs of texts that share a band are ever compared.
    texts = stored(rows.join(shared.select("words").distinct(), "words", "left_semi").groupBy("words").agg(F.first("runs").alias("runs")))
    links, found = None, None
    for step in range(STEPS + exhaustive):
        placed = shared.withColumn("component", F.col("words")) if found is None else shared.join(
            found, shared["words"] == found["node"], "left").withColumn("component", F.coalesce("component", "words")).drop("node")
        if step < 2:
            pairs = met_in_bands(placed.where(F.col("place") < (FIRST_BANDS, BANDS)[step]), step)
        elif step < STEPS:
            pairs = closest_outside(placed, step - 1)
        else:
            split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
            apart = placed.join(split.select("band"), "band").select("words", "component").distinct()
            pairs = sharing_rare_runs(stored(apart.join(texts, "words")), similarity)
        new = stored(similar(stored(pairs.select("a", "b").distinct()), texts, similarity))
        if links is None or not new.isEmpty():
            links = new if links is None else links.union(new)
            found = components(links)
    sizes = rows.where("words is not null").groupBy("words").agg(F.min("key").alias("key"), F.count("*").alias("n"))
    members = sizes.join(found, sizes["words"] == found["node"], "left").select(
        "words", "key", "n", F.coalesce("component", "words").alias("component"))
    classes = members.groupBy("component").agg(F.min("key").alias("class_id"), F.sum("n").alias("class_size"))
    named = members.select("words", "component").join(classes, "component").drop("component")
    alone = F.col("words").isNull()
    return rows.select("key", "words").join(named, "words", "left").select(
        F.col("key").alias(key), F.when(alone, F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, 1).otherwise(F.col("class_size")).alias("class_size"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def first_of_each_class(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row of each class of near-duplicates: that with the smallest key, and any one of rows that share it."""
    classes = near_duplicates(docs, key, text, similarity)
    first = classes.where(F.col(key).eqNullSafe(F.col("class_id"))).select(F.col(key).alias("__first")).distinct()
    kept = docs.join(first, F.col(key).eqNullSafe(F.col("__first")), "left_semi")
    return kept.where(F.col(key).isNotNull()).dropDuplicates([key]).unionByName(kept.where(F.col(key).isNull()))
