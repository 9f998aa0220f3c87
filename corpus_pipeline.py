"""From raw documents to training sequences: the corpus operators in order.

Each stage takes the documents that the stage before it kept and returns those that it keeps, with
their columns unchanged; the last one returns packed sequences. Between stages the documents are
written as Parquet and read back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm import exact_copies, packing, simhash, text_rules, weak_labels
from edupanel.llm.queries import END_ID, byte_tokenizer, read
from edupanel.llm.staging import staged


def keep_judged(docs: DataFrame, judge: Callable[..., DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps. Each row goes by its own verdict, also where rows share an id
    or have none: a row is known by its id together with all that a verdict looks at. The order of columns stays."""
    key = F.struct("doc_id", F.sha2(F.encode("text", "UTF-8"), 256).alias("digest"), "lang", "source")
    kept = judge(docs.withColumn("row_key", key), id_column="row_key").where("kept")
    kept = kept.select(F.col("doc_id").alias("kept_key")).distinct()
    return docs.join(kept, key == F.col("kept_key"), "left_semi")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text rules."""
    return keep_judged(docs, text_rules.quality_rules)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on them, accepts."""
    return keep_judged(docs, weak_labels.classify_quality)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of linked fingerprints."""
    return simhash.drop_near_duplicates(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, byte_tokenizer(), END_ID)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("exact dedup", exact_dedup),
    ("SimHash near-dedup", near_dedup),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
