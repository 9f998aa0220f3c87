"""Named queries of the corpus operators over a tables folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm import (context_trees, exact_copies, filter_audit, language_model, licences, merkle_tree, packing, page_wrappers, piece_index,
                          simhash, text_rules, token_files, weak_labels)
from edupanel.sources.tables import table_path

END_ID = 2


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, table))


def byte_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in training sequences of at most 1024 tokens; ``ids_crc32`` is the CRC-32
    of a piece's ids as little-endian unsigned 32-bit integers."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), byte_tokenizer(), END_ID, 1024,
                                  F.crc32("ids").alias("ids_crc32"))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files, read the files back and describe each document:
    where its ids start in the corpus, how many there are, and their CRC-32."""
    manifest = token_files.write_token_files(read(spark, tables_dir, "documents"), byte_tokenizer(), END_ID)
    return token_files.read_token_files(manifest).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy that stays, the size of its group of equal texts, and the
    SHA-256 of the text."""
    return exact_copies.exact_duplicates(read(spark, tables_dir, "documents"))


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its fingerprint over three-word shingles and its group of documents that
    are linked by at most two differing bits."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the quality rules."""
    return text_rules.quality_rules(read(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document text and line that is a known licence or licence notice."""
    return licences.scan_licences(read(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the votes of rough rules."""
    return weak_labels.classify_quality(read(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its number of characters."""
    return page_wrappers.extract_main_text(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again: the number of ids, their hash,
    and the CRC-32 of the decoded text, which is that of the document's text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = piece_index.decode_pieces(piece_index.encode_pieces(read(spark, tables_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.xxhash64("ids").alias("ids_hash"),
                          F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document, by a model of four in five documents and by a unigram
    baseline."""
    return language_model.score_documents(read(spark, tables_dir, "documents"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle proof for every document. One document in seven is presented with a changed n_chars, to show that
    exactly the changed ones fail."""
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    return merkle_tree.merkle_proofs(read(spark, tables_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"],
                                     presented={"n_chars": F.col("n_chars") + F.when(changed, 1).otherwise(0)})


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by its text alone, learned from three in four documents."""
    return context_trees.identify_languages(read(spark, tables_dir, "documents"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order of the filters."""
    return filter_audit.filter_interactions(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
