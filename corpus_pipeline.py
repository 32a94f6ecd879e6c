"""Prepare a training corpus: from the ``documents`` table to packed token sequences.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which :func:`run` writes as Parquet to the
shared scratch folder and reads again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmstat.llm import decontamination, line_runs, near_duplicates, packing, toxicity
from realmstat.llm.queries import learnable
from realmstat.session import scratch_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return toxicity.without_toxic(docs, toxicity.trained(docs, learnable(_read(spark, sf_dir, "labels"))))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of runs of lines, and documents that consist of nothing else."""
    rest = line_runs.without_repeated_lines(docs, count="_deleted_lines")
    return (rest.where((F.col("_deleted_lines") == 0) | (F.trim(F.translate("text", "\n", " ")) != ""))
            .withColumn("n_chars", F.when(F.col("_deleted_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("bigint"))
            .drop("_deleted_lines"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that share ten consecutive words with a benchmark item."""
    return decontamination.without_contaminated(docs, _read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 4096 tokens."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", delete_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = _read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
