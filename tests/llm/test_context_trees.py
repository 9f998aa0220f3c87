"""Code lengths against a plain version of the same model, and accuracy on held-out texts."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest

from edupanel.llm import context_trees
from edupanel.llm.sampling import sample_texts

# Made-up sentences of four languages.
WORDS = {
    "en": "the river and old mill with morning boats that wait there until some fog has gone which they know".split(),
    "de": "der fluss und die alte mühle mit booten am morgen warten dort bis nebel sich über dem wasser auflöst".split(),
    "fr": "la rivière et le vieux moulin avec des bateaux du matin attendent là que ce brouillard se lève enfin".split(),
    "el": "το ποτάμι και ο παλιός μύλος με τις βάρκες το πρωί περιμένουν εκεί μέχρι να φύγει η ομίχλη".split(),
}


def plain_bits(training: list[bytes], text: bytes, order: int = context_trees.MAX_ORDER) -> float:
    """The code length by one dictionary of followers per context."""
    after: dict[bytes, Counter] = defaultdict(Counter)
    for t in training:
        t = b"\n" * order + t.lower()
        for i in range(order, len(t)):
            for k in range(order + 1):
                after[t[i - k:i]][t[i]] += 1
    bits, text = 0.0, b"\n" * order + text.lower()
    for i in range(order, len(text)):
        for k in range(order, -1, -1):
            seen = after.get(text[i - k:i])
            if seen:
                total = sum(seen.values()) + len(seen)
                if text[i] in seen:
                    bits -= log2(seen[text[i]] / total)
                    break
                bits -= log2(len(seen) / total)
        else:
            bits += 8
    return bits


def sentences(n: int, words: int = 12) -> list[tuple[str, str]]:
    draw = np.random.default_rng(5)
    return [(" ".join(draw.choice(WORDS[lang], words)), lang) for lang in WORDS for _ in range(n)]


def test_code_lengths_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(context_trees, "PIECE", 50)
    monkeypatch.setattr(context_trees, "TRAINING_TEXTS", 1 << 60)  # a seat for every text
    rows = sentences(10)
    trees = context_trees.fit_trees(spark.createDataFrame([(bytearray(t.encode()), lang) for t, lang in rows], "text binary, lang string"))
    texts = [*(t.encode() for t, _ in sentences(2, 30)), b"a", b"QUITE other words 123 !?", "日本".encode(), b""]
    want = [[plain_bits([t.encode() for t, name in rows if name == lang], text) for lang in trees.languages] for text in texts]
    assert trees.languages == sorted(WORDS)
    np.testing.assert_allclose(trees.code_lengths(texts), want, rtol=1e-9)


def test_languages_of_held_out_texts(spark):
    rows = [(i, text, lang, 0.5) for i, (text, lang) in enumerate(sentences(60))]
    odd = [(None, "the old mill", "en", 0.0), (1001, None, "en", 0.0), (1002, "", "en", 0.0), (1003, "12 + 3 !", "de", 0.0), (1004, "the fog", None, 0.0),
           (1005, "the river and the mill " * 50_000, None, 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in context_trees.identify_languages(docs).collect()}
    assert len(got) == len(rows) + len(odd) and 40 < sum(r.held_out for r in got.values()) < 80
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang, _ in rows)
    assert [(got[i].lang_pred, got[i].score) for i in (1001, 1002, 1003)] == [("und", 0.0)] * 3
    assert got[None].lang_pred == got[1004].lang_pred == got[1005].lang_pred == "en"
    assert context_trees.identify_languages(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in context_trees.identify_languages(docs.where("lang IS NULL")).collect()} == {"und"}


@pytest.mark.parametrize("rows", [1, 30, 3000])
def test_samples_are_bounded_and_never_empty(spark, rows):
    docs = spark.range(rows).selectExpr("concat('text ', id DIV 2) AS text", "CASE WHEN id % 10 = 0 THEN 'a' ELSE 'b' END AS lang")
    got = sample_texts(docs, 100, "lang").collect()
    assert len(set(got)) == len(got) and {r.lang for r in got} == {r.lang for r in docs.distinct().collect()}
    assert max(Counter(r.lang for r in got).values()) <= 100 and (rows < 3000 or len(got) > 190)
