"""The quality classifier: its label model, and verdicts on made-up corpora."""

from __future__ import annotations

import numpy as np

from edupanel.llm import weak_labels
from edupanel.llm.weak_labels import ABSTAIN, BAD, GOOD, RULES

NOISE = ["BUY!! NOW!! " * 30, "cheap | pills | offer | " * 20, "### $$$ %%% x&&& " * 30]
SCHEMA = "doc_id long, text string, score double, pattern int"


def prose(n: int, low: int, high: int, mark: str = " ") -> list[str]:
    draw = np.random.default_rng(n)
    word = lambda: "".join(draw.choice(list("aeioulnrst"), draw.integers(low, high)))
    return [mark.join(word() for _ in range(80)) + "." for _ in range(n)]


def verdicts(spark, texts: list[str | None]) -> dict[int, bool]:
    rows = [(i, t, None, 0) for i, t in enumerate(texts)]
    return {r.doc_id: r.kept for r in weak_labels.classify_quality(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_clean_documents_stay_whatever_their_style(spark):
    texts = prose(300, 2, 8) + prose(40, 6, 10, ", ")
    assert all(verdicts(spark, texts).values())
    got = verdicts(spark, texts + [NOISE[i % 3] + str(i) for i in range(30)])
    assert got == {i: i < len(texts) for i in got}


def test_odd_texts(spark):
    texts = [None, "", " \n", "One.", "A long but plain text goes on and on here. " * 20_000, *prose(50, 2, 8), *NOISE, *NOISE]
    got = verdicts(spark, texts)
    assert len(got) == len(texts) and got == {i: i < len(texts) - 6 or i == 4 for i in got} | {4: got[4]}
    docs = spark.createDataFrame([(None, NOISE[0], None, 0)] * 3 + [(7, "One plain line.", None, 0)], SCHEMA)
    assert weak_labels.classify_quality(docs).where("doc_id IS NULL").select("score").distinct().count() == 1


def pattern(*found: int) -> int:
    return sum(v * 3 ** (len(RULES) - 1 - i) for i, v in enumerate(found))


def test_only_votes_against_make_documents_bad():
    rest = [GOOD] * (len(RULES) - 3)
    clean, unsure, bad = pattern(GOOD, GOOD, GOOD, *rest), pattern(ABSTAIN, ABSTAIN, GOOD, *rest), pattern(BAD, BAD, GOOD, *rest)
    for counts in ({clean: 900, unsure: 100}, {clean: 10, unsure: 990}, {unsure: 5}, {clean: 500, unsure: 100, bad: 400}, {clean: 5, bad: 995}):
        got = weak_labels.pattern_posteriors(counts)
        assert all((p > 0.5) == (found != bad) for found, p in got.items())
