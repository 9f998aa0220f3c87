"""How text filters interact: what each removes, at every place in every order.

A document is known by the set of filters that it fails, its mask, and documents of one mask behave alike.
So Spark counts masks, and the orders are worked out on the counts. In min-plus algebra, where a
product adds and a sum takes the minimum, the matrix of masks (0 where a filter fails, else infinite) times the
matrix of positions (the inverse of every order) gives the step at which each mask is removed in each order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")  # the filter that compares documents; the others look at one text
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_UPPER_PERCENT = 5
UPPER = bytes(range(65, 91))
CONTINUATION = bytes(range(128, 192))  # UTF-8 bytes that begin no code point
SIGNS = b"#$%&*|"
WEIGHTS = ["documents", "good", "toxic"]


def text_mask(text: bytes) -> int:
    """The filters A to D that a text (UTF-8) fails, one bit each."""
    words = text.split()  # bytes are split at ASCII white space only
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, UPPER))) > MAX_UPPER_PERCENT * len(text.translate(None, CONTINUATION))) << 2
            | (len(text.translate(None, SIGNS)) < len(text)) << 3)


def removal_steps(masks: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step (from 0) at which each mask is removed in each order; the number of filters if never."""
    n = orders.shape[1]
    failing = np.where(masks[:, None] >> np.arange(n) & 1, 0, n)
    positions = np.argsort(orders, axis=1)  # the inverse permutations
    return np.minimum((failing[:, None, :] + positions[None]).min(axis=2), n)


def audit(masks: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray | list[str]]:
    """The audit of documents with these ``masks``; ``weights`` has their numbers in the columns of WEIGHTS."""
    n = len(FILTERS)
    orders = np.array(list(permutations(range(n))))
    removed_at = removal_steps(masks, orders)
    removed = np.zeros((len(orders), n + 1, len(WEIGHTS)), np.int64)
    np.add.at(removed, (np.arange(len(orders)), removed_at), weights[:, None, :])
    documents = weights[:, 0]
    fails = masks[:, None] >> np.arange(n) & 1
    unique = documents @ (fails * (fails.sum(1, keepdims=True) == 1))
    earlier = fails[:, orders] * (removed_at[:, :, None] < np.arange(n))  # masks x orders x steps
    shapley = np.bincount(orders.ravel(), weights=removed[:, :n, 0].ravel(), minlength=n).astype(np.int64)
    return {
        "filter_order": ["".join(FILTERS[f] for f in order) for order in orders for _ in range(n)],
        "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)),
        "kept": (documents.sum() - removed[:, :n, 0].cumsum(1)).ravel(),
        "removed": removed[:, :n, 0].ravel(),
        "redundant": np.tensordot(documents, earlier, 1).ravel(),
        "unique_fails": unique[orders].ravel(),
        "good_lost": removed[:, :n, 1].ravel(),
        "toxic_lost": removed[:, :n, 2].ravel(),
        "shapley": shapley[orders].ravel(),
    }


def mask_counts(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, part_column: str) -> DataFrame:
    """part, mask, and the number of all, good and toxic documents (WEIGHTS).

    Copies are counted without gathering them: rows of one text shrink to one row per part, which remembers
    what its smallest id weighs, before the texts meet.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("part"), pa.array([text_mask(t) for t in texts], pa.int32()),
                 pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], ["id", "part", "mask", "digest"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                       F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    rows = rows.mapInArrow(look, f"id {id_type}, part string, mask int, digest binary")
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(*[
        F.max(F.when(F.col(name) == 1, 1).otherwise(0)).cast("long").alias(alias) for name, alias in (("quality", "good"), ("toxic", "toxic"))])
    each = rows.join(marks, "id", "left").groupBy("id", "part", "mask", "digest").agg(
        F.count("*").alias("documents"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in WEIGHTS[1:]])
    same = each.groupBy("digest", "part", "mask").agg(
        *[F.sum(name).alias(name) for name in WEIGHTS], F.min(F.struct("id", *WEIGHTS)).alias("first"))
    least = F.min(F.struct("first.id")).over(Window.partitionBy("digest"))
    originals = F.when(F.struct("first.id") == least, 1).otherwise(0)
    counts = same.withColumn("originals", originals).select("part", F.explode(F.array(
        F.struct("mask", *[(F.col("originals") * F.col(f"first.{name}")).alias(name) for name in WEIGHTS]),
        F.struct(F.col("mask").bitwiseOR(COPY).alias("mask"),
                 *[(F.col(name) - F.col("originals") * F.col(f"first.{name}")).alias(name) for name in WEIGHTS]))).alias("c"))
    return counts.groupBy("part", "c.mask").agg(*[F.sum(f"c.{name}").alias(name) for name in WEIGHTS])


def filter_interactions(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        part_column: str = "source") -> DataFrame:
    """Audit five filters on every document, by part and for all orders in which they can be applied.

    A document fails A with fewer than MIN_WORDS words, B if under MIN_DISTINCT_PERCENT % of its words are distinct,
    C if over MAX_UPPER_PERCENT % of its characters are A-Z, D if it holds any of SIGNS, and E if a document with a
    smaller id has the same text, in any part and also if that one is removed. ``labels`` (doc_id, quality, toxic) mark
    good and toxic documents.

    One row per part, filter_order and step (from 1): the documents kept after the step and removed in it; redundant,
    which fail its filter and went earlier; unique_fails, which fail this filter only; good_lost and toxic_lost of
    the removed; and shapley, what the filter removes in all orders together.

    Null texts count as empty, null parts as the empty string, and a null id as the smallest; rows of one id and
    text are no copies of each other; of repeated labels each mark counts; texts of any length are read whole;
    other columns are ignored; an empty table gives no rows.
    """

    def orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():  # one per part, with 2^5 masks at most
                columns = audit(np.array([c["mask"] for c in row["counts"]]),
                                np.array([[c[name] for name in WEIGHTS] for c in row["counts"]], np.int64))
                yield pa.RecordBatch.from_pydict({"part": [row["part"]] * len(columns["step"]), **columns})

    counts = mask_counts(docs, labels, id_column, text_column, part_column)
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return counts.groupBy("part").agg(F.collect_list(F.struct("mask", *WEIGHTS)).alias("counts")) \
        .mapInArrow(orders, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in names))
