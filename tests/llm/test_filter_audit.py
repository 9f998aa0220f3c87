"""The filter audit against a version that applies every order to every document."""

from __future__ import annotations

import re
from itertools import permutations

from edupanel.llm import filter_audit

PROSE = " ".join(f"word{i}" for i in range(60))
# Made-up texts that fail none, one or several filters; copies in one and in two parts; odd rows.
ROWS = [
    (3, PROSE, "a"), (1, PROSE, "b"), (2, PROSE, "a"), (9, PROSE, None), (4, PROSE + " 50% off", "a"), (5, "few words", "a"),
    (6, "same " * 80, "a"), (7, PROSE.upper(), "b"), (8, "BUY $$$ " * 40, "b"), (10, None, "a"), (11, "", "b"), (12, " \t\n", ""),
    (13, PROSE.replace(" ", "\xa0"), "b"), (14, "É" * 100 + " " + PROSE, "a"), (15, PROSE + " " + "AB" * 12, "c"), (None, PROSE, "c"),
    (16, PROSE + " x" * 30_000, "c"), (17, "few words", "c"), (17, "few words", "c"), (5, "few words", "c"),
]
LABELS = [(3, 1, 0), (1, 1, 1), (4, 0, 1), (5, 1, None), (6, None, 1), (7, 0, 0), (17, 1, 1), (5, 0, 1), (99, 1, 1)]


def fails(row, rows) -> set[str]:
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    smallest = lambda i: (i is not None, i or 0)
    found = {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": any((r[1] or "") == text and smallest(r[0]) < smallest(row[0]) for r in rows)}
    return {name for name, failed in found.items() if failed}


def expected(rows, labels) -> set[tuple]:
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    out = set()
    for part in {r[2] or "" for r in rows}:
        failing = [(r[0], fails(r, rows)) for r in rows if (r[2] or "") == part]
        found, sums = {}, dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = failing
            for step, name in enumerate(order, 1):
                removed = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                everywhere = [x for x in failing if name in x[1]]
                found["".join(order), step] = (
                    len(left), len(removed), len(everywhere) - len(removed), sum(x[1] == {name} for x in failing),
                    sum(x[0] in good for x in removed), sum(x[0] in toxic for x in removed))
                sums[name] += len(removed)
        out |= {(part, order, step, *counts, sums[order[step - 1]]) for (order, step), counts in found.items()}
    return out


def test_audit_equals_applying_every_order(spark):
    docs = spark.createDataFrame([(*r, "?", 0) for r in ROWS], "doc_id long, text string, source string, mask string, documents int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(docs, labels).collect()
    assert len(got) == 4 * 600 and set(map(tuple, got)) == expected(ROWS, LABELS)
    assert filter_audit.filter_interactions(docs.limit(0), labels).count() == 0
    assert filter_audit.filter_interactions(docs, labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0
