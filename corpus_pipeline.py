"""From raw documents to a training mix: language, near-duplicates, benchmark leaks, identifiers and source weights.

Each stage takes the session, the documents that its predecessor kept and the folder of the
tables, and returns a DataFrame. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.decontamination import without_leaks
from tideline.llm.identifiers import redact_identifiers
from tideline.llm.languages import language_mixture, learn_languages
from tideline.llm.mixing import mix_sources, mixed_copies
from tideline.llm.near_duplicates import first_of_each_class
from tideline.session import new_run_dir


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in a language of the corpus; null, empty and letterless texts go."""
    return docs.where(language_mixture(F.col("text"), learn_languages(docs))["fits"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return first_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with identifiers of persons replaced by their kind."""
    return redact_identifiers(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row for each time that the mix takes a document, numbered in ``copy``."""
    return mixed_copies(mix_sources(docs, "doc_id"))


STAGES = [
    ("language ID", identify_languages),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII", mask_identifiers),
    ("mixing sources", mix_by_weight),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
