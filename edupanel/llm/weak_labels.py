"""Quality classifier trained without hand-made labels.

Several rough rules vote on every document. Expectation maximisation over the counts of their vote
patterns estimates how often each rule is right, which gives every pattern a probability of
being good text. A rule that abstains says nothing, and every rule counts as better than chance, so only
votes against documents can make some of them bad. These probabilities train a linear scorer over hashed
features, which then judges every document, also those on which the rules abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.llm.sampling import sample_texts
from edupanel.llm.staging import staged

# The scorer is fitted to at most this many different texts, drawn by their hash.
TRAINING_TEXTS = 10_000
FEATURES = 1 << 13
EM_STEPS = 100
# Before any votes are counted, rules are expected to vote against so much of the good and of the bad documents on
# which they vote, with the weight of so many documents; and a vote against is at least LEAST_RATIO times as likely for bad ones.
FALSE_ALARMS, HITS, EXPECTED_WEIGHT, LEAST_RATIO = 0.005, 0.3, 10.0, 4.0
FIT_STEPS = 200
MIN_SCORE = 0.5

GOOD, BAD, ABSTAIN = 0, 1, 2
# Rules: statistic, then the bounds of its bad and of its good range; between them a rule abstains.
RULES = [
    ("symbols_per_word", 0.20, 0.05),
    ("upper_share", 0.40, 0.15),
    ("repeated_windows", 0.40, 0.10),
    ("repeated_pairs", 0.50, 0.30),
    ("repeated_neighbours", 0.20, 0.03),
    ("exclamations_per_word", 0.30, 0.05),
    ("other_signs", 0.13, 0.07),
    ("lone_signs", 0.15, 0.03),
    ("word_length", 9.0, 7.0),
]
# The features of the rules' statistics: so many ranges each, after those of the signs.
RANGES = 32
SIGN_FEATURES = FEATURES - RANGES * len(RULES)
_SYMBOLS = b"#*$%&|<>{}=_~^@"
_UPPER, _LOWER, _DIGITS = (bytes(range(a, b)) for a, b in ((65, 91), (97, 123), (48, 58)))
_OTHER_LETTERS = bytes(range(128, 256))
_SHAPE = bytearray(range(256))
for _bytes, _sign in ((_UPPER, b"A"), (_LOWER + _OTHER_LETTERS, b"a"), (_DIGITS, b"0"), (b" \t\n\x0b\x0c\r", b" ")):
    for _b in _bytes:
        _SHAPE[_b] = _sign[0]
_SHAPE = bytes(_SHAPE)


def statistics(text: bytes) -> dict[str, float]:
    """The statistics that the rules look at; a text without words has none of their faults."""
    words = text.split()
    n = max(1, len(words))
    share = lambda signs: len(text) - len(text.translate(None, signs))
    upper, letters = share(_UPPER), share(_UPPER + _LOWER + _OTHER_LETTERS)
    pairs = len(set(zip(words, islice(words, 1, None))))
    windows = len(set(zip(words, islice(words, 1, None), islice(words, 2, None))))
    lone = sum(1 for w in words if len(w) == 1 and not w.isalnum())
    neighbours = sum(map(eq, words, islice(words, 1, None)))
    length = sum(map(len, words))
    return {
        "symbols_per_word": share(_SYMBOLS) / n,
        "upper_share": upper / max(1, letters) if n >= 5 else 0.0,
        "repeated_windows": 1 - windows / (n - 2) if n > 5 else 0.0,
        "repeated_pairs": 1 - pairs / (n - 1) if n > 5 else 0.0,
        "repeated_neighbours": neighbours / (n - 1) if n > 5 else 0.0,
        "exclamations_per_word": text.count(b"!") / n,
        "other_signs": 1 - (letters + share(_DIGITS)) / length if n >= 20 else 0.0,
        "lone_signs": lone / n,
        "word_length": length / n,
    }


def votes(stats: dict[str, float]) -> int:
    """The rules' votes as one number, a digit to the base 3 for each rule."""
    pattern = 0
    for name, bad, good in RULES:
        vote = BAD if stats[name] >= bad else GOOD if stats[name] <= good else ABSTAIN
        pattern = 3 * pattern + vote
    return pattern


def features(text: bytes, stats: dict[str, float]) -> np.ndarray:
    """Hashed features, with repeats: three signs in a row after runs of capitals, small letters, digits
    and other signs have shrunk to one sign, and one feature for each statistic's range."""
    signs = np.frombuffer(text.translate(_SHAPE), np.uint8).astype(np.int64)
    signs = signs[np.flatnonzero(np.diff(signs, prepend=-1))]
    triples = (signs[:-2] * 1_000_003 + signs[1:-1] * 10_007 + signs[2:] * 101) % SIGN_FEATURES
    ranges = [SIGN_FEATURES + RANGES * i + min(RANGES - 1, int(8 * stats[name] / bad)) for i, (name, bad, _) in enumerate(RULES)]
    return np.concatenate([triples, ranges])


def weighted_features(text: bytes, stats: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a text and their weights: a share for the signs, 1 for the ranges."""
    found, counts = np.unique(features(text, stats), return_counts=True)
    total = max(1, int(counts.sum()) - len(RULES))
    return found, np.where(found < SIGN_FEATURES, np.sqrt(counts / total), 1.0)


def pattern_posteriors(counts: dict[int, int]) -> dict[int, float]:
    """Probability that a document with each vote pattern is good, by expectation maximisation. A pattern without
    a vote against the document is never called bad."""
    patterns = np.array(sorted(counts))
    n = np.array([counts[p] for p in patterns], float)
    digits = np.stack([patterns // 3 ** (len(RULES) - 1 - i) % 3 for i in range(len(RULES))])
    against, voted = digits == BAD, digits != ABSTAIN
    good = np.where(against.any(0), 0.1, 0.9)
    for _ in range(EM_STEPS):
        rate = lambda weight, expected: (against @ weight + EXPECTED_WEIGHT * expected) / (voted @ weight + EXPECTED_WEIGHT)
        alarms = np.minimum(rate(n * good, FALSE_ALARMS), 0.99 / LEAST_RATIO)
        hits = np.clip(rate(n * (1 - good), HITS), LEAST_RATIO * alarms, 0.99)
        share = np.clip((n @ (1 - good) + 1) / (n.sum() + 2), 0.0, 0.5)
        odds = np.log(1 - share) - np.log(share) + np.log(alarms / hits) @ against + np.log((1 - alarms) / (1 - hits)) @ (voted & ~against)
        good = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return dict(zip(patterns.tolist(), good.tolist()))


def fit_scorer(index: np.ndarray, weight: np.ndarray, row: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on soft ``target`` labels; the last one is the intercept."""
    w, g2 = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    n = len(target)
    # Both classes count the same, however rare bad documents are.
    good = target >= 0.5
    balance = np.where(good, 1 / max(1, good.sum()), 1 / max(1, n - good.sum()))
    for _ in range(FIT_STEPS):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights=weight * w[index], minlength=n) + w[-1], -50, 50)))
        error = (p - target) * balance
        gradient = np.append(np.bincount(index, weights=weight * error[row], minlength=FEATURES), error.sum())
        gradient[:-1] += 1e-4 * w[:-1]
        g2 += gradient ** 2
        w -= 0.3 * gradient / np.sqrt(g2)
    return w


def classify_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document.

    One row per input row: doc_id, label_probability (what the rules' votes say), score (0 to 1, the
    scorer's probability of good text) and kept (score of at least MIN_SCORE). A null text counts as empty,
    and an empty text shows no fault and is kept; rows with null or repeated ids are each scored by their text, and
    equal texts get equal scores; texts of any length are read whole; other columns are ignored; an empty table gives
    no rows.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.encode(F.coalesce(text_column, F.lit("")), "UTF-8").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            patterns = [votes(statistics(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(patterns, pa.int32())], ["doc_id", "pattern"])

    voted = staged(rows.mapInArrow(vote, f"doc_id {id_type}, pattern int"), "votes")
    counts = {r.pattern: r.n for r in voted.groupBy("pattern").agg(F.count("*").alias("n")).collect()}  # 3^rules at most
    posterior = pattern_posteriors(counts) if counts else {}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text"):
                stats = statistics(text.as_py())
                found, weight = weighted_features(text.as_py(), stats)
                out.append({"target": posterior[votes(stats)], "index": found, "weight": weight})
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("target", pa.float64()), ("index", pa.list_(pa.int64())), ("weight", pa.list_(pa.float64()))]))

    drawn = sample_texts(rows.select("text"), TRAINING_TEXTS)
    sample = drawn.mapInArrow(describe, "target double, index array<long>, weight array<double>").toArrow().combine_chunks()
    if sample.num_rows:
        lists = sample["index"].combine_chunks()
        row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        weights = fit_scorer(lists.flatten().to_numpy(), sample["weight"].combine_chunks().flatten().to_numpy(),
                             row, sample["target"].to_numpy())
    else:
        weights = np.zeros(FEATURES + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, scores = [], []
            for text in batch.column("text"):
                text = text.as_py()
                stats = statistics(text)
                found, weight = weighted_features(text, stats)
                labels.append(posterior[votes(stats)])
                scores.append(1 / (1 + np.exp(-np.clip(weights[found] @ weight + weights[-1], -50, 50))) if text else 1.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(labels), pa.array(scores)],
                                             ["doc_id", "label_probability", "score"])

    scored = rows.mapInArrow(score, f"doc_id {id_type}, label_probability double, score double")
    return scored.withColumn("kept", F.col("score") >= MIN_SCORE)
