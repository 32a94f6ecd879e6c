"""The corpus operators applied to the tables ``documents``, ``benchmark``, ``labels`` and ``pages`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realmstat.llm import (decontamination, line_runs, near_duplicates, packing, personal_data, quality, repeated_bytes,
                           source_divergence, toxicity, url_filters, web_archives)
from realmstat.session import scratch_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Each document's words that occur in runs of ten words of a benchmark item, and a digest of those items."""
    found = decontamination.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near duplicates: at least 85 % of their three-word shingles in common."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), shingle=3, percent=85).select(
        "doc_id", "n_shingles", "component_id", "kept")


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of at most 4096 tokens.

    ``tokenizers``: folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_documents(_table(spark, root, "documents"), path).drop("loss_tokens")


def learnable(labels: DataFrame) -> DataFrame:
    """Labelled rows outside the fifth that is held out to measure models."""
    return labels.where(~held_out())


def held_out() -> Column:
    """Whether a document belongs to the held-out fifth; a null id does not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score, verdict and toxic spans of each document; a fifth of the labels is held out."""
    docs = _table(spark, root, "documents")
    field = toxicity.trained(docs, learnable(_table(spark, root, "labels")))
    return toxicity.toxicity(docs, field).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents, less the later copies of runs of lines, with the number of lines deleted."""
    return line_runs.without_repeated_lines(_table(spark, root, "documents"), count="n_deleted").select(
        "doc_id", "text", "n_deleted")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    return quality.judged(_table(spark, root, "documents"), learnable(_table(spark, root, "labels")))


def documents_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts and digest of the strict finds, and the places of all finds."""
    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"].cast("string"), s["end"].cast("string"))), ",")

    found = personal_data.personal_data(_table(spark, root, "documents")).withColumn("base", F.filter("spans", lambda s: s["base"]))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
              for kind in personal_data.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(places(F.col("base")), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


#: Publishers' sections that are barred or cleared for the corpus.
URL_RULES = [url_filters.Rule("block", "net", "/"), url_filters.Rule("allow", "example.net", "/en/"),
             url_filters.Rule("block", "example.com", "/de/"), url_filters.Rule("allow", "org", "/fr/")]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url may be used, by rules that also hold for its aliases."""
    return url_filters.filtered(_table(spark, root, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to compressed web archives and list the records read back from them."""
    pages, path = _table(spark, root, "pages"), scratch_path(spark, "archives")
    web_archives.write_archives(pages, path)
    kind = dict(pages.dtypes)["page_id"]
    records = web_archives.read_archives(spark.read.parquet(path), payloads=False)
    broken = F.raise_error(F.concat(F.lit("unreadable record in "), "path", F.lit(": "), "problem"))
    return records.select(F.when(F.col("problem").isNotNull(), broken.cast("string")).when(F.col("page") != "", F.col("page")).cast(kind).alias("page_id"),
                          "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without the strings of 400 bytes that occur more than once."""
    found = repeated_bytes.without_repeated_bytes(_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart in vocabulary, and the terms that set each source apart."""
    return source_divergence.divergence(_table(spark, root, "documents"))
