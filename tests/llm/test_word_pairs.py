"""Pair scores against a plain version over one list of texts."""

import math
from collections import Counter

import numpy as np
import pytest

from edupanel.llm.word_pairs import DISCOUNT, GAIN_STEP, PAIR_ROW_TYPE, pair_scores, pairs_of_batch

# Word ids below 6; 6 stands for all rare words. Classes: 0, 1, and 2 for the rare ones.
CLASSES = np.array([0, 0, 0, 1, 1, 1, 2])
SHARE = [0.5, 0.3, 0.2, 0.6, 0.3, 0.1, 1.0]
TEXTS = [[0, 1, 3, 0, 1], [0, 1, 4, 6, 5], [], [6], [5] * 300, [0, 2, 3, 0, 1], [2, 2, 6, 6, 1], [0, 1, 3, 0, 1], [3]]
TRAINING = [True, True, True, True, True, False, False, True, False]


def plain_probability(before, word, counts):
    """Of ``word`` within its class, after ``before``."""
    alike = {w: n for (b, w), n in counts.items() if b == before and CLASSES[w] == CLASSES[word]}
    total = sum(alike.values())
    if not total:
        return SHARE[word]
    return max(alike.get(word, 0) - DISCOUNT, 0) / total + DISCOUNT * len(alike) / total * SHARE[word]


def pairs(text):
    return [(b, w) for b, w in zip([None, *text], text) if w != 6]


@pytest.mark.parametrize("n_shards", [1, 7])
@pytest.mark.parametrize("batch_size", [2, 100])
def test_pair_scores_match_plain_version(spark, n_shards, batch_size):
    rows = []
    for a in range(0, len(TEXTS), batch_size):
        texts = [np.array(t, np.int64) for t in TEXTS[a:a + batch_size]]
        rows += pairs_of_batch(a, texts, np.array(TRAINING[a:a + batch_size]), CLASSES, n_shards).to_pylist()
    rows = spark.createDataFrame([tuple(r.values()) for r in rows], PAIR_ROW_TYPE)
    got = {r.row: r.pair_score for r in pair_scores(rows, np.log10(SHARE)).collect()}

    counts = Counter(p for text, used in zip(TEXTS, TRAINING) if used for p in pairs(text))
    for row, text in enumerate(TEXTS):
        expected = sum(math.log10(plain_probability(b, w, counts) / SHARE[w]) for b, w in pairs(text))
        assert got.get(row, 0) == pytest.approx(expected, abs=GAIN_STEP / 2 * len(text) + 1e-9)
    for before in [None, *range(7)]:  # the probabilities of a class sum to one after any word
        assert sum(plain_probability(before, w, counts) for w in range(3)) == pytest.approx(1)


def test_texts_of_rare_words_have_no_pairs():
    assert pairs_of_batch(0, [np.array([6, 6]), np.array([], np.int64)], np.array([True, True]), CLASSES, 3).num_rows == 0
