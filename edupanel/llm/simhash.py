"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints within two bits of each other agree in at least six of their eight bytes. The
inverted index therefore has one list for every choice of six byte positions and the bytes
found there: the documents of a pair that reaches the guaranteed number of matches share at
least one whole list, and no other pair is looked at. A list leaves two bytes free, so it
holds at most 65,536 different fingerprints however many documents it stands for. Within a
list the links are verified by looking up each fingerprint's neighbours, not pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupanel.llm.components import connected_components
from edupanel.llm.staging import staged

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Shingles whose bits are counted at a time, which bounds the memory for a text of any length.
COUNTED_SHINGLES = 1 << 17


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles, lower-cased in A-Z; 0 without words."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII rules only
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words \
        else iter([b" ".join(tokens)])
    n = max(1, len(tokens) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, COUNTED_SHINGLES):
        part = hashes[start:start + COUNTED_SHINGLES].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_column: str = "doc_id",
                 text_column: str = "text", **others: Column) -> DataFrame:
    """doc_id, fingerprint (long) and the string columns ``others`` of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64()), *map(batch.column, names)],
                                             ["doc_id", "fingerprint", *names])

    names = list(others)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                       *[column.alias(name) for name, column in others.items()])
    return rows.mapInArrow(compute, ", ".join(["doc_id long", "fingerprint long", *[f"{name} string" for name in names]]))


def close_links(values: np.ndarray, flips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each of ``values`` (sorted) that has a neighbour under ``flips``, with the smallest value
    that it reaches through such neighbours."""
    n = len(values)
    ends: list[np.ndarray] = []
    for start in range(0, n, 1 << 12):
        near = values[start:start + (1 << 12), None] ^ flips
        at = np.minimum(np.searchsorted(values, near), n - 1)
        i, j = np.nonzero(values[at] == near)
        ends.append(np.stack([i + start, at[i, j]]))
    a, b = np.concatenate(ends, axis=1)
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        new = new[new]
        if (new == label).all():
            linked = np.unique(a)
            return values[linked], values[label[linked]]
        label = new


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all values of column ``fingerprint`` (distinct longs) within ``max_bits``
    bits of each other; values far apart stay unlinked unless a chain of close ones joins them."""
    free = list(combinations(range(8), max_bits))  # byte positions where a close pair may differ
    masks = [sum(0xFF << 8 * p for p in positions) for positions in free]
    flips = []
    for positions in free:
        bits = [1 << 8 * p + k for p in positions for k in range(8)]
        flips.append(np.array([sum(c) for n in range(1, max_bits + 1) for c in combinations(bits, n)],
                              np.uint64).view(np.int64))
    signed = [int(np.array(~m & (1 << 64) - 1, np.uint64).view(np.int64)) for m in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes"))
                               for i, m in enumerate(signed)])).alias("key")
    lists = distinct.select(keys, "fingerprint").groupBy("key.choice", "key.bytes") \
        .agg(F.collect_list("fingerprint").alias("values")).where(F.size("values") > 1)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for choice, values in zip(batch.column("choice").to_pylist(), batch.column("values")):
                a, b = close_links(np.sort(values.values.to_numpy()), flips[choice])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return lists.select("choice", "values").mapInArrow(verify, "a long, b long").where("a != b").distinct()


def fingerprint_groups(rows: DataFrame, first: Column, max_bits: int = MAX_BITS) -> DataFrame:
    """fingerprint, first and root of every distinct fingerprint of ``rows``: the aggregate ``first`` over its
    rows, and the fingerprint that stands for all those linked with it."""
    distinct = staged(rows.groupBy("fingerprint").agg(first.alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    return staged(distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                  .withColumn("root", F.coalesce("root", "fingerprint")), "rooted-fingerprints")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per input row: doc_id, fingerprint (16 lowercase hex digits), component_id (the
    smallest doc_id that can be reached, its own included). Null, empty and blank texts have
    fingerprint zero and are linked like others; a null id is passed over when the
    smallest is taken. An empty table gives no rows; other columns are ignored.
    """
    rows = staged(fingerprints(docs, words, id_column, text_column), "fingerprints")
    rooted = fingerprint_groups(rows, F.min("doc_id"), max_bits)
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = rooted.join(components, "root").select("fingerprint", "component_id")
    return rows.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group, one with the smallest id, with its columns unchanged. A group without
    ids keeps one of its rows, and different texts that share an id are grouped each by itself."""
    digest = F.sha2(F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8"), 256)
    rows = fingerprints(docs, words, id_column, text_column, digest=digest)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "digest"))
    kept = fingerprint_groups(rows, first, max_bits).groupBy("root").agg(F.min("first").alias("first")) \
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.digest").alias("kept_text"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("id"), digest.alias("digest"))
    same = rows.id.eqNullSafe(kept.kept_id) & (rows.digest == kept.kept_text)
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")
