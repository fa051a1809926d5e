"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the one before it wrote. All but the last keep the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.decontamination import remove_benchmark
from marketpulse.llm.line_dedup import remove_repeated_lines
from marketpulse.llm.packing import pack_texts
from marketpulse.llm.simhash import keep_one_of_each
from marketpulse.llm.tables import free_name, read_table
from marketpulse.llm.toxicity import fit_toxicity, score_toxicity
from marketpulse.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a model trained on the labelled ones."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, model, output=score).where(F.col(score) < 0.5).drop(score)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; one with nothing else goes."""
    removed = free_name(docs, "removed_lines")
    cut = remove_repeated_lines(docs, removed=removed)
    return cut.where((F.col(removed) == 0) | (F.trim("text") != "")).drop(removed)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; one with nothing else goes."""
    return remove_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sequence of each document, none with two of one source."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the shared folder."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
