"""Language-model scores: a hashed maximum-entropy model with a class-factored softmax.

The probability of a word is that of its class given the words before it, times that of the word
within its class. Frequent words are classed by the language that uses them most and by their
frequency; all others, unseen words included, share one class. The class model is a softmax over hashed
features: the word before, the two words before, and the word before last (a skip feature). It starts from
how often each class follows each feature; then tasks update it by gradient steps on their own documents,
and their changes are averaged.

Within its class, a frequent word is scored by the word before it (``word_pairs``), any other by its count.

A unigram baseline with add-half smoothing is computed along the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupanel.llm.exact_copies import lower_ascii
from edupanel.llm.staging import staged
from edupanel.llm.text_rules import WHITE
from edupanel.llm.word_pairs import PAIR_ROW, PAIR_ROW_TYPE, pair_scores, pairs_of_documents, shards_for

END = "\n"  # no word holds white space
# Words known to every task; the others are counted and looked up by a join.
FREQUENT_WORDS = 200_000
LANGUAGES, BANDS = 7, 8
RARE = LANGUAGES * BANDS  # the class of all other words
CLASSES = RARE + 1
BUCKETS = 1 << 13
SLICES = 64  # parts of the weights that are averaged separately
ROUNDS = 3  # each training document is used in one of them; the first one counts
STEP_TOKENS = 1024
RATE = 0.2
# How much each feature's counts say at the start, and how many unseen words of average classes it holds.
START_SHARE, START_WORDS = 0.5, 5.0


def held_out(id_column: Column) -> Column:
    """Whether a document takes no part in training: one in five, by the CRC-32 of its id."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit(""))) % 5 == 1


def word_counts(docs: DataFrame, text_column: str, group_column: str) -> DataFrame:
    """word, n, and the group (language) that uses it most, over all ``docs``; END once per text."""
    text = F.btrim(lower_ascii(F.col(text_column)), F.lit(WHITE))
    words = F.when(text == "", F.array(F.lit(END))).otherwise(F.concat(F.split(text, r"[\x20\x09-\x0D]+"), F.array(F.lit(END))))
    each = docs.select(F.explode(words).alias("word"), F.coalesce(F.col(group_column).cast("string"), F.lit("")).alias("group"))
    return each.groupBy("word", "group").agg(F.count("*").alias("n")) \
        .groupBy("word").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).group.alias("group"))


def places(buckets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the weights of these buckets and classes stand in the flattened table, which numpy adds to much faster."""
    return (buckets * CLASSES + classes).reshape(-1)


class ClassModel:
    """The frequent words, their classes, and the weights of the class softmax."""

    def __init__(self, words: list[str], counts: np.ndarray, groups: list[str]):
        self.ids = {w.encode(): i for i, w in enumerate(words)}
        self.counts = counts
        order = np.cumsum(counts) - counts  # words come by falling frequency
        band = np.minimum(BANDS - 1, order * BANDS // max(1, int(counts.sum())))
        totals: dict[str, int] = {}
        for group, n in zip(groups, counts.tolist()):
            totals[group] = totals.get(group, 0) + n
        place = {g: min(i, LANGUAGES - 1) for i, g in enumerate(sorted(totals, key=lambda g: (-totals[g], g)))}
        language = np.fromiter((place[g] for g in groups), np.int64, len(groups))
        self.classes = np.append(language * BANDS + band, RARE)  # the last word id stands for all rare words
        sums = np.bincount(self.classes[:-1], weights=counts, minlength=CLASSES)
        self.within = np.append(np.log10(counts / sums[self.classes[:-1]]), 0.0)
        self.weights = np.zeros((BUCKETS, CLASSES), np.float32)

    def tokens(self, text: str | None) -> tuple[list[bytes], np.ndarray]:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        words.append(END.encode())
        return words, np.fromiter(map(self.ids.get, words, repeat(len(self.ids))), np.int64, len(words))

    @staticmethod
    def contexts(ids: np.ndarray) -> np.ndarray:
        """The three hashed features before each word; a text starts with marks that are no words."""
        padded = np.concatenate([[-1, -1], ids]) + 2
        last, skip = padded[1:-1], padded[:-2]
        return np.stack([last * 0x9E3779B1, (last * 0x85EBCA6B) ^ (skip * 0xC2B2AE35), skip * 0x27D4EB2F + 1]) >> 9 & BUCKETS - 1

    def probabilities(self, contexts: np.ndarray) -> np.ndarray:
        scores = self.weights.take(contexts[0], axis=0)
        scores += self.weights.take(contexts[1], axis=0)
        scores += self.weights.take(contexts[2], axis=0)
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= np.einsum("ij->i", scores)[:, None]
        return scores

    def learn(self, contexts: np.ndarray, classes: np.ndarray, seen: np.ndarray) -> None:
        """One gradient step; a feature moves by the mean gradient of the words it stands before."""
        gradient = self.probabilities(contexts)
        gradient[np.arange(len(classes)), classes] -= 1
        weights = self.weights.reshape(-1)
        for feature in contexts:
            times = np.bincount(feature, minlength=BUCKETS)
            seen += times
            share = (RATE / times[feature]).astype(np.float32)
            np.subtract.at(weights, places(feature[:, None], np.arange(CLASSES)), (gradient * share[:, None]).reshape(-1))


def train_round(model: ClassModel, docs: DataFrame, counting: bool) -> np.ndarray:
    """The weights after every task has learned from its part of ``docs`` (column text)."""
    rows_per_slice = BUCKETS // SLICES

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Contexts and classes of STEP_TOKENS words at a time; the last ones may be fewer."""
        waiting, n = [], 0
        for batch in batches:
            for text in batch.column("text"):
                ids = model.tokens(text.as_py())[1]
                waiting.append(np.vstack([model.contexts(ids), model.classes[ids]]))
                n += len(ids)
                if n >= STEP_TOKENS:
                    ready = np.concatenate(waiting, 1)
                    full = n // STEP_TOKENS * STEP_TOKENS
                    for a in range(0, full, STEP_TOKENS):
                        yield ready[:-1, a:a + STEP_TOKENS], ready[-1, a:a + STEP_TOKENS]
                    waiting, n = [ready[:, full:]], n - full
        if n:
            ready = np.concatenate(waiting, 1)
            yield ready[:-1], ready[-1]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, seen = model.weights.copy(), np.zeros(BUCKETS)
        change = np.zeros((BUCKETS, CLASSES))
        for contexts, classes in examples(batches):
            if counting:
                np.add.at(change.reshape(-1), places(contexts, classes), 1.0)
                seen += np.bincount(contexts.reshape(-1), minlength=BUCKETS)
            else:
                model.learn(contexts, classes, seen)
        if not counting:
            change = (model.weights - start) * seen[:, None]
        model.weights = start  # the worker may run another task with this model
        change = np.hstack([change, seen[:, None]]).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"slice": list(range(SLICES)), "data": [
            change[i * rows_per_slice:(i + 1) * rows_per_slice].tobytes() for i in range(SLICES)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, data in zip(batch.column("slice").to_pylist(), batch.column("data")):
                sums[i] = sums.get(i, 0) + np.frombuffer(data.as_buffer(), np.float32).astype(np.float64)
        yield pa.RecordBatch.from_pydict({"slice": list(sums), "data": [s.tobytes() for s in sums.values()]},
                                         pa.schema([("slice", pa.int64()), ("data", pa.binary())]))

    changes = docs.mapInArrow(learn, "slice long, data binary").repartition("slice").mapInArrow(add, "slice long, data binary")
    total = np.zeros((BUCKETS, CLASSES + 1))
    for row in changes.collect():  # SLICES rows, as large as the weights together
        total[row.slice * rows_per_slice:(row.slice + 1) * rows_per_slice] = np.frombuffer(row.data).reshape(-1, CLASSES + 1)
    change, seen = total[:, :-1], total[:, -1:]
    if not counting:
        return (model.weights + change / np.maximum(seen, 1)).astype(np.float32)
    usual = (change.sum(0) + 1) / (change.sum() + CLASSES)
    ratio = (change + START_WORDS * usual) / (seen + START_WORDS) / usual
    return (START_SHARE * np.log(ratio) + np.log(usual) / 3).astype(np.float32)  # three features add up


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    group_column: str = "lang") -> DataFrame:
    """Score every document by a model of the documents that are not held out.

    One row per input row: doc_id, held_out, n_tokens (words and one end), n_known (those seen in training),
    train_tokens, base_score and score: the log10 probability of the text by the unigram baseline and by
    the model. Null and empty texts hold the end only; a null id is trained on; null languages form a group
    of their own; repeated rows are each counted and scored; texts of any length are scored whole; other columns,
    whatever their names, are left out; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                       F.col(group_column).alias("group"), held_out(F.col(id_column)).alias("held_out"))
    training = rows.where("NOT held_out")
    counts = staged(word_counts(training, "text", "group"), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    model = ClassModel(top["word"].to_pylist(), top["n"].to_numpy().astype(np.int64), top["group"].to_pylist())
    for part in range(ROUNDS):
        use = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == part
        model.weights = train_round(model, training.where(use).select("text"), counting=part == 0)

    all_words = total.n + 0.5 * (total.words + 1)
    rare_total = total.n - int(model.counts.sum()) + 0.5 * (total.words - len(model.counts) + 1)
    known_base = np.append(np.log10((model.counts + 0.5) / all_words), 0.0)
    n_shards = shards_for(total.n)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            out, texts = [], []
            for text in batch.column("text"):
                words, ids = model.tokens(text.as_py())
                texts.append(ids.astype(np.int32))
                value = model.within[ids].sum()
                contexts, classes = model.contexts(ids), model.classes[ids]
                for a in range(0, len(ids), STEP_TOKENS):
                    p = model.probabilities(contexts[:, a:a + STEP_TOKENS])
                    value += np.log10(np.maximum(p[np.arange(len(p)), classes[a:a + STEP_TOKENS]], 1e-30)).sum()
                rare = [words[i].decode("utf-8", "surrogatepass") for i in np.flatnonzero(ids == len(model.ids))]
                out.append((part + n, len(ids), known_base[ids].sum(), value, rare))
                n += 1
            if not out:
                continue
            row, tokens, base, value, rare = zip(*out)
            trained = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            pairs = pairs_of_documents(row[0], texts, trained, model.classes, n_shards)
            documents = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(row, pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array(base, pa.float64()), pa.array(value, pa.float64()), pa.array(rare, pa.list_(pa.string()))],
                ["doc_id", "held_out", "row", "n_tokens", "base", "value", "rare"])
            yield from pa.concat_tables([pa.Table.from_batches([documents]), pairs], promote_options="default").to_batches()

    id_type = rows.schema["doc_id"].dataType.simpleString()
    written = staged(rows.select("doc_id", "held_out", "text").mapInArrow(
        score, f"doc_id {id_type}, held_out boolean, row long, n_tokens long, base double, value double, rare array<string>, {PAIR_ROW_TYPE}"),
        "word-scores")
    scored = written.where("shard IS NULL").drop(*PAIR_ROW.names)
    in_context = pair_scores(written.where("shard IS NOT NULL").select(*PAIR_ROW.names), model.within)
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    n = F.coalesce("n", F.lit(0)) + F.lit(0.5)
    rest = rare.groupBy("row").agg(F.sum(F.log10(n / all_words)).alias("base_rest"), F.sum(F.log10(n / rare_total)).alias("rest"),
                                   F.sum(F.when(F.col("n").isNull(), 1).otherwise(0)).alias("unknown"))
    zero = lambda name: F.coalesce(name, F.lit(0))
    return scored.drop("rare").join(rest, "row", "left").join(in_context, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - zero("unknown")).alias("n_known"),
        F.lit(total.n).cast("long").alias("train_tokens"), (F.col("base") + zero("base_rest")).alias("base_score"),
        (F.col("value") + zero("rest") + zero("pair_score")).alias("score"))
