"""How much the word before says about a word within its class: a table that grows with the corpus.

Every pair of a word and the one before it that training texts hold is a feature of its own. The table is never in
one place: pairs are dealt over shards by the word before and the class, so that a shard can make the probabilities
of a class sum to one. Tasks that read texts send each shard the different pairs of a batch of documents with their
counts; the shard adds them up, and answers each batch with one number a pair. A frequent pair is thus sent once a
batch, however often it occurs.

The counts are discounted before the model has to meet them (a pair seen once may be chance). With one feature a
word, the weights that meet them can be written down, and no gradient steps are needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

DISCOUNT = 0.75
SHARD_TOKENS = 1 << 21  # tokens of the corpus for each shard; a shard must fit into a task
CODE_BITS = 42  # a pair's code, below its shard
MOST_SHARDS = 1 << 63 - CODE_BITS  # beyond 4 trillion tokens, shards grow instead
BATCH_TOKENS = 1 << 20  # documents whose pairs are sent together
GAIN_STEP = 1e-3  # shards answer in whole steps
PLACES = -1  # the "shard" of the row that says where a batch's pairs stand
PAIR_ROW_TYPE = "first long, shard int, pairs binary, counts binary"
PAIR_ROW = pa.schema([("first", pa.int64()), ("shard", pa.int32()), ("pairs", pa.binary()), ("counts", pa.binary())])


def packed(values: np.ndarray) -> bytes:
    """Compressed by byte planes: the high bytes of most numbers are alike."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype)[:, 0]


def shards_for(n_tokens: int) -> int:
    return min(MOST_SHARDS, 1 + n_tokens // SHARD_TOKENS)


def pairs_of_batch(first: int, texts: list[np.ndarray], training: np.ndarray, classes: np.ndarray, n_shards: int) -> pa.Table:
    """Rows of type PAIR_ROW for a batch of documents, the first of which is row ``first``.

    ``texts`` are word ids; the last id of ``classes`` stands for all rare words, which can be the word before only.
    ``counts`` are those of the documents in ``training``. One more row lists, pair by pair, the documents that hold it.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    words = np.concatenate([np.zeros(0, np.int32), *texts], dtype=np.int32)
    before = np.append(np.int32(-1), words[:-1])[:len(words)] + 1
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    doc = np.repeat(np.arange(len(texts), dtype=np.uint32), sizes)
    common = words < len(classes) - 1
    words, before, doc = words[common], before[common], doc[common]
    if not len(words):
        return PAIR_ROW.empty_table()
    context = before.astype(np.int64) * int(classes.max() + 1) + classes[words]
    keys = (context * 0x9E3779B1 >> 16) % n_shards
    keys <<= CODE_BITS
    context *= len(classes)
    keys += context
    keys += words
    del context, before, words
    order = np.argsort(keys)
    keys, doc = keys[order], doc[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    times = np.diff(np.append(starts, len(keys))).astype(np.uint32)
    counts = np.add.reduceat(training[doc].astype(np.uint32), starts, dtype=np.uint32)
    shards, codes = keys[starts] >> CODE_BITS, keys[starts] & (1 << CODE_BITS) - 1
    found, begins = np.unique(shards, return_index=True)
    rows = [(first, PLACES, packed(doc), packed(times))]
    for shard, a, b in zip(found.tolist(), begins, np.append(begins[1:], len(codes))):
        rows.append((first, shard, packed(np.diff(codes[a:b], prepend=0)), packed(counts[a:b])))
    return pa.Table.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), PAIR_ROW)], schema=PAIR_ROW)


def pairs_of_documents(first: int, texts: list[np.ndarray], training: np.ndarray, classes: np.ndarray, n_shards: int) -> pa.Table:
    """``pairs_of_batch`` for any number of documents, in batches of about BATCH_TOKENS."""
    batch = np.cumsum([len(t) for t in texts]) // BATCH_TOKENS
    starts = np.unique(batch, return_index=True)[1]
    return pa.concat_tables([pairs_of_batch(first + a, texts[a:b], training[a:b], classes, n_shards)
                             for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(texts)])])


def gains(codes: np.ndarray, counts: np.ndarray, within: np.ndarray) -> np.ndarray:
    """log10 of how much likelier each pair's word is after the word before it than in its class at large.

    ``codes`` rise and hold all pairs of their contexts; ``within`` is the log10 share of each word in its class.
    """
    context = codes // len(within)
    starts = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
    spread = lambda sums: np.repeat(sums, np.diff(np.append(starts, len(codes))))
    total, kinds = spread(np.add.reduceat(counts, starts)), spread(np.add.reduceat((counts > 0).astype(float), starts))
    share = 10.0 ** within[codes % len(within)]
    seen = np.maximum(total, 1)
    likely = np.maximum(counts - DISCOUNT, 0) / seen + DISCOUNT * kinds / seen * share
    return np.where(total > 0, np.log10(np.where(total > 0, likely, 1) / share), 0)


def streamed(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, Iterator[dict]]]:
    """Rows with the same ``key``, which stand together; one row is unpacked at a time."""
    rows = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
    return groupby(rows, lambda row: row[key])


def pair_scores(rows: DataFrame, within: np.ndarray) -> DataFrame:
    """row and pair_score: what the pairs of each document add to its log10 probability. ``rows`` are those of
    ``pairs_of_batch`` for the whole corpus."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, asked in streamed(batches, "shard"):
            firsts, codes, counts = zip(*((r["first"], np.cumsum(unpacked(r["pairs"], np.int64)),
                                           unpacked(r["counts"], np.uint32)) for r in asked))
            table, place = np.unique(np.concatenate(codes), return_inverse=True)
            gain = gains(table, np.bincount(place, np.concatenate(counts)), within)
            gain = np.round(gain / GAIN_STEP).astype(np.int16)
            ends = np.cumsum([len(c) for c in codes])
            for first, a, b in zip(firsts, np.append(0, ends), ends):
                yield pa.RecordBatch.from_pydict({"first": [first], "shard": [shard], "pairs": [packed(gain[place[a:b]])],
                                                  "counts": [None]}, PAIR_ROW)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, parts in streamed(batches, "first"):
            places = next(parts)  # PLACES sorts before every shard
            doc, times = unpacked(places["pairs"], np.uint32), unpacked(places["counts"], np.uint32)
            gain = np.concatenate([unpacked(r["pairs"], np.int16) for r in parts]) * GAIN_STEP
            sums = np.bincount(doc, np.repeat(gain, times))
            yield pa.RecordBatch.from_pydict({"row": first + np.arange(len(sums)), "pair_score": sums})

    answers = rows.where(f"shard <> {PLACES}").repartition("shard").sortWithinPartitions("shard").mapInArrow(answer, PAIR_ROW_TYPE)
    return rows.where(f"shard = {PLACES}").union(answers).repartition("first").sortWithinPartitions("first", "shard") \
        .mapInArrow(add_up, "row long, pair_score double")
