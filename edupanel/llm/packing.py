"""Packing documents into training sequences of a fixed number of tokens.

Texts become ids and are cut into pieces of at most one sequence. The packing itself needs
only the number of pieces of each length, at most ``capacity`` numbers whatever the corpus
size, so it is planned on the driver and every piece then finds its own place:

1. Linear grouping: the large lengths are split into groups of about equal numbers of pieces
   and rounded up to the longest of their group, which leaves few sizes.
2. Configurations of these sizes that fill a sequence best are applied as often as they can be.
3. The pieces' own lengths take the place of the rounded ones, which opens small gaps.
4. Small pieces go to the tightest gap that takes them, then to new sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edupanel.llm.encoding import batch_encoder, text_slices, with_end
from edupanel.llm.staging import staged

CAPACITY = 1024
SIZE_GROUPS = 400
# Pieces up to this share of a sequence are the small ones that fill gaps.
SMALL_SHARE = 1 / 3

Run = tuple[int, list[int]]  # so many sequences with pieces of these lengths


def group_lengths(counts: np.ndarray, smallest: int, groups: int) -> dict[int, list[list[int]]]:
    """The lengths from ``smallest`` on in groups of about equal numbers of pieces: for each
    group's longest length its [length, number] pairs, longest first."""
    per_group = max(1, -(-int(counts[smallest:].sum()) // groups))
    grouped: dict[int, list[list[int]]] = {}
    filled = per_group
    for length in range(len(counts) - 1, smallest - 1, -1):
        if counts[length]:
            if filled >= per_group:
                top, filled = length, 0
                grouped[top] = []
            grouped[top].append([length, int(counts[length])])
            filled += int(counts[length])
    return grouped


def best_pair(sizes: np.ndarray, left: dict[int, int], room: int) -> list[int]:
    """One or two of ``sizes`` (ascending) that fill ``room`` best, [] if none fits."""
    fits = sizes[:np.searchsorted(sizes, room, "right")]
    if not len(fits):
        return []
    partner = np.searchsorted(fits, room - fits, "right") - 1
    total = fits + np.where(partner >= 0, fits[partner], 0)
    for i in np.argsort(-total, kind="stable")[:8]:
        a, b = int(fits[i]), int(fits[partner[i]]) if partner[i] >= 0 else 0
        if b and (a != b or left[a] > 1):
            return [a, b]
        if not b:
            return [a]
    return [int(fits[-1])]


def configurations(left: dict[int, int], capacity: int) -> Iterator[Run]:
    """Fill sequences with the sizes in ``left`` (their numbers) until none is left."""
    left = dict(left)
    while left:
        sizes = np.array(sorted(left))
        config = [int(sizes[-1])]
        room = capacity - config[0]
        while room:
            rest = {s: n - config.count(s) for s, n in left.items()}
            more = best_pair(np.array(sorted(s for s, n in rest.items() if n > 0), int), rest, room)
            if not more:
                break
            config += more
            room -= sum(more)
        times = min(left[s] // config.count(s) for s in set(config))
        yield times, config
        for s in config:
            left[s] -= times
        left = {s: n for s, n in left.items() if n}


def take(stock: list[list[int]], n: int) -> list[list[int]]:
    """Remove ``n`` pieces from the front of ``stock``; return their [length, number] pairs."""
    taken = []
    while n:
        length, there = stock[0]
        used = min(there, n)
        taken.append([length, used])
        n -= used
        if used == there:
            stock.pop(0)
        else:
            stock[0][1] -= used
    return taken


def substitute(runs: Iterator[Run], grouped: dict[int, list[list[int]]]) -> Iterator[Run]:
    """Put the pieces' own lengths in the place of their group's size."""
    for times, config in runs:
        slots_left = [take(grouped[size], times) for size in config]
        while times:
            n = min(stock[0][1] for stock in slots_left)
            yield n, [take(stock, n)[0][0] for stock in slots_left]
            times -= n


def plan_packing(counts: np.ndarray, capacity: int = CAPACITY, groups: int = SIZE_GROUPS) -> list[Run]:
    """Sequences for ``counts[length]`` pieces of each length up to ``capacity``."""
    small = int(capacity * SMALL_SHARE)
    grouped = group_lengths(counts, small + 1, groups)
    sizes = {size: sum(n for _, n in stock) for size, stock in grouped.items()}
    gaps: dict[int, list[Run]] = defaultdict(list)
    for times, lengths in substitute(configurations(sizes, capacity), grouped):
        gaps[capacity - sum(lengths)].append((times, lengths))
    for length in range(small, 0, -1):
        n = int(counts[length])
        while n:
            room = next((r for r in range(length, capacity + 1) if gaps.get(r)), None)
            times, lengths = gaps[room].pop() if room is not None else (n, [])
            # New sequences hold as many of these pieces as fit, so that few are opened.
            fit = 1 if lengths else min(n, capacity // length)
            used = min(times, n // fit)
            if used < times and lengths:
                gaps[room].append((times - used, lengths))
            lengths = lengths + [length] * fit
            gaps[capacity - sum(lengths)].append((used, lengths))
            n -= used * fit
    return [run for runs in gaps.values() for run in runs]


def slots(runs: list[Run]) -> np.ndarray:
    """Where the pieces go: rows (length, first rank, first sequence, offset), sorted. The
    pieces of a length are ranked from 0; those from one row's rank to the next row's go to
    consecutive sequences from the row's first one on, each at the row's offset."""
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for times, lengths in runs:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each text, append ``end_id`` and cut it into pieces of ``capacity`` ids; the first
    piece takes the remainder. Columns: doc_id, piece, start, length, ids (binary, unsigned 32-bit
    little-endian), and part and rank, which number the pieces of one length within a task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part_number = batch_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, counts = with_end(*encoder.encode(part.column("text")), end_id)
                pieces = -(-counts // capacity)
                doc = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = counts - (pieces - 1) * capacity
                length = np.where(piece == 0, first[doc], capacity)
                start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
                order = np.argsort(length, kind="stable")
                ordered = length[order]
                rank = np.empty(len(doc), np.int64)
                rank[order] = np.arange(len(doc)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(length, minlength=capacity + 1)
                at = np.concatenate([[0], np.cumsum(length)]) * 4
                data = pa.Array.from_buffers(pa.binary(), len(doc), [
                    None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays([
                    part.column("id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start),
                    pa.array(length), data, pa.array(np.full(len(doc), part_number)), pa.array(rank)],
                    ["doc_id", "piece", "start", "length", "ids", "part", "rank"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary, part long, rank long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY,
                   content=None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece, start, length, the piece's content, sequence_id and offset.
    ``content`` derives the content column from the binary column ``ids``; by default the ids
    themselves. A null text is an empty one and still gives a piece with the end id; rows with
    null or equal ids are packed like others; an empty table gives no rows.
    """
    content = F.col("ids") if content is None else content
    pieces = staged(cut_pieces(docs, tokenizer, end_id, capacity, id_column, text_column)
                    .select("doc_id", "piece", "start", "length", content, "part", "rank"), "pieces")
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = staged(by_part.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[row.length] = row.n
    table = slots(plan_packing(counts, capacity))
    keys = table[:, 0] << 44 | table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slot = table[np.searchsorted(keys, length.to_numpy() << 44 | rank.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": slot[:, 2] + rank.to_numpy() - slot[:, 1], "offset": slot[:, 3]})

    placed = pieces.join(by_part.drop("n"), ["part", "length"]) \
        .withColumn("place", place("length", F.col("rank") + F.col("before")))
    return placed.select("*", "place.*").drop("part", "rank", "before", "place")
