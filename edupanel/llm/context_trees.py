"""Language identification by prediction by partial matching.

For every language a tree of byte contexts of up to MAX_ORDER bytes counts which bytes follow. A text's code
length in a language is the number of bits that these frozen counts need for it: a byte is coded in the
longest context in which it has been seen, and each longer known context costs an escape. The language with the
shortest code wins.

What a byte costs depends only on the bytes before it, so the costs of all seen sequences are worked out once for all
languages, and whole texts are scored by table lookups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edupanel.llm.sampling import sample_texts

MAX_ORDER = 3
# The trees are fitted to at most so many different texts of each language.
TRAINING_TEXTS = 1000
UNDETERMINED = "und"
# Texts are cut into pieces of this many bytes, each with the context before it, to bound the memory.
PIECE = 1 << 20
START = b"\n" * MAX_ORDER


def sequences(text: bytes) -> Iterator[np.ndarray]:
    """For each byte of a text, the number that it forms with the MAX_ORDER bytes before it; A-Z in lower case."""
    padded = np.frombuffer(START + text.lower(), np.uint8)
    for start in range(0, len(text), PIECE):
        part = padded[start:start + PIECE + MAX_ORDER].astype(np.uint32)
        n = len(part) - MAX_ORDER
        yield sum(part[i:i + n] << np.uint32(8 * (MAX_ORDER - i)) for i in range(MAX_ORDER + 1))


def last_bytes(sequence: np.ndarray, n: int) -> np.ndarray:
    return sequence & np.uint32((1 << 8 * n) - 1)


def positions(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` stands in the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ContextTrees:
    """The context trees of several languages, as bits per sequence and bits per escape."""

    def __init__(self, languages: list[str], language: np.ndarray, sequence: np.ndarray, count: np.ndarray):
        """``count`` times ``sequence`` (a byte after its context) occurs in the language with number ``language``."""
        self.languages = languages
        shape = len(languages)
        self.orders: list[tuple[np.ndarray, np.ndarray]] = []  # by context length: sequences and their bits
        self.escapes: list[tuple[np.ndarray, np.ndarray]] = []  # by context length: contexts and their escape bits
        for order in range(MAX_ORDER + 1):
            seen = last_bytes(sequence, order + 1)
            keys = np.unique(seen) if order else np.arange(256, dtype=np.uint32)
            counts = np.zeros((len(keys), shape))
            np.add.at(counts, (np.searchsorted(keys, seen), language), count)
            contexts, context = np.unique(keys >> np.uint32(8), return_inverse=True)
            total, different = np.zeros((2, len(contexts), shape))
            np.add.at(total, context, counts)
            np.add.at(different, context, counts > 0)
            known = total > 0
            escape = np.where(known, np.log2(np.maximum(total + different, 1)) - np.log2(np.maximum(different, 1)), 0.0)
            if order:
                shorter = self.orders[-1][1][np.searchsorted(self.orders[-1][0], last_bytes(keys, order))]
            else:
                shorter = np.full((256, shape), 8.0)
            coded = np.log2(np.maximum((total + different)[context], 1)) - np.log2(np.maximum(counts, 1))
            self.orders.append((keys, np.where(counts > 0, coded, escape[context] + shorter)))
            self.escapes.append((contexts, escape))

    def code_lengths(self, texts: Iterable[bytes]) -> np.ndarray:
        """The bits that each text needs in each language."""
        out = []
        for text in texts:
            bits = np.zeros(len(self.languages))
            for sequence in sequences(text):
                for order in range(MAX_ORDER, -1, -1):
                    keys, costs = self.orders[order]
                    at, found = positions(keys, last_bytes(sequence, order + 1))
                    bits += np.bincount(at[found], minlength=len(keys)) @ costs if len(sequence) > len(keys) else costs[at[found]].sum(0)
                    sequence = sequence[~found]
                    if not len(sequence):
                        break
                    contexts, escape = self.escapes[order]
                    at, found = positions(contexts, last_bytes(sequence >> np.uint32(8), order))
                    bits += escape[at[found]].sum(0)
            out.append(bits)
        return np.array(out).reshape(-1, len(self.languages))


def fit_trees(rows: DataFrame) -> ContextTrees:
    """The context trees of a sample of ``rows`` (text as bytes, lang)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                for part in sequences(text.as_py()):
                    found, n = np.unique(part, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)],
                                                     ["lang", "sequence", "n"])

    counts = sample_texts(rows, TRAINING_TEXTS, "lang").select("text", "lang").mapInArrow(count, "lang string, sequence long, n long") \
        .groupBy("lang", "sequence").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    language = np.searchsorted(np.array(languages, object), np.array(counts["lang"].to_pylist(), object)) if languages else np.empty(0, int)
    return ContextTrees(languages, language, counts["sequence"].to_numpy().astype(np.uint32), counts["n"].to_numpy())


def held_out(id_column: Column) -> Column:
    """Whether a document takes no part in training: one in four, by the CRC-32 of its id."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit(""))) % 4 == 2


def identify_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang") -> DataFrame:
    """The language of every text, learned from the documents that are not held out and have a language.

    One row per input row: doc_id, held_out, lang_pred and score, the language's probability if all languages are
    equally likely. A text that is null or has no letter is UNDETERMINED with score 0, and so is every text if
    there is nothing to learn from. Of equally short codes the first language by name wins. A null id is
    trained on; rows with equal texts get equal results; texts of any length are read whole; other columns are
    ignored; an empty table gives no rows.
    """
    text = F.when(F.col(text_column).rlike(r"\p{L}"), F.encode(F.col(text_column), "UTF-8"))
    rows = docs.select(F.col(id_column).alias("doc_id"), held_out(F.col(id_column)).alias("held_out"), text.alias("text"),
                       F.col(lang_column).cast("string").alias("lang"))
    trees = fit_trees(rows.where("NOT held_out AND text IS NOT NULL AND lang IS NOT NULL"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column("text")]
            found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            lettered = [i for i, t in enumerate(texts) if t is not None and trees.languages]
            if lettered:
                bits = trees.code_lengths(texts[i] for i in lettered)
                best = bits.argmin(1)
                scores[lettered] = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
                for i, language in zip(lettered, best):
                    found[i] = trees.languages[language]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(found, pa.string()), pa.array(scores)],
                                             ["doc_id", "held_out", "lang_pred", "score"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "held_out", "text").mapInArrow(
        score, f"doc_id {id_type}, held_out boolean, lang_pred string, score double")
