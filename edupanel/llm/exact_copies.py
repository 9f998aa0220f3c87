"""Exact duplicates: grouping by a 128-bit content hash, with the bytes compared in each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edupanel.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Group the documents whose texts are equal but for the case of A-Z.

    Returns one row per input row: doc_id, keep_id (the largest doc_id of the group), group_size,
    kept, text_sha256 (of the normalised text). A null text equals an empty one. A null id counts as
    the smallest. If the id that stays occurs in several rows of a group, all of them are
    marked kept. An empty table gives no rows; other columns are ignored.

    Texts are grouped by hash and text together, so rows with one hash but different bytes
    stay apart; copies within a task meet before the shuffle, which spreads a text with very
    many copies. Rows then find their group by the hash alone, and by the text as well
    only where a hash is shared by different texts.
    """
    text = lower_ascii(F.col(text_column))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"),
                       content_hash(text).alias("hash"))
    groups = rows.groupBy("hash", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.select("hash", "keep_id", "group_size", F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"))
    groups = staged(groups.withColumn("texts", F.count("*").over(Window.partitionBy("hash"))), "copy-groups")
    found = rows.select("doc_id", "hash").join(groups.where("texts = 1"), "hash")
    shared = groups.where("texts > 1")
    if not shared.isEmpty():
        both = ["hash", "text_sha256"]
        ambiguous = rows.withColumn("text_sha256", F.sha2(F.encode("text", "UTF-8"), 256)).drop("text")
        found = found.unionByName(ambiguous.join(shared, both))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, with their columns unchanged: one row of each group of equal texts,
    also where rows repeat an id or have none."""
    kept = exact_duplicates(docs, id_column, text_column).where("kept")
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    digest = F.sha2(F.encode(lower_ascii(F.col(text_column)), "UTF-8"), 256)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("id"), digest.alias("digest"))
    same = rows.id.eqNullSafe(kept.kept_id) & (rows.digest == kept.kept_text)
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")
