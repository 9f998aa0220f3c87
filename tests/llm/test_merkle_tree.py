"""Merkle proofs against a plain Python tree."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from edupanel.llm import merkle_tree

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree long"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def proofs(digests: list[str]) -> tuple[str, list[list[tuple[str, int]]]]:
    """The root, and for every leaf its siblings with their side (0 left, 1 right; alone: no sibling and side 2)."""
    ways = [[] for _ in digests]
    at = list(range(len(digests)))
    while len(digests) > 1:
        for i, place in enumerate(at):
            other = place ^ 1
            ways[i].append((digests[other], other & 1) if other < len(digests) else ("", 2))
        digests = [digest(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
        at = [place // 2 for place in at]
    return digests[0], ways


def expected(rows, tampered) -> list[tuple]:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[2], []).append(row)
    trees = [proofs([leaf(r) for r in members]) for members in groups.values()]
    root, top = proofs([subroot for subroot, _ in trees])
    out = []
    for members, (subroot, ways), above in zip(groups.values(), trees, top):
        for row, way in zip(members, ways):
            folded = leaf(tampered(row))
            for other, side in way + above:
                folded = digest(folded) if side == 2 else digest(other, folded) if side == 0 else digest(folded, other)
            proof = digest(*[other for other, _ in way + above])
            out.append((row[0], leaf(row), subroot, root, proof, folded, folded == root))
    return out


def key(row):
    return tuple((v is not None, v) for v in row)


# Groups of 1, 2, 3, 65 and 200 leaves; null and repeated ids, null values, an empty and a long text.
ROWS = [(i, "web", lang, 3, f"text {i}", "?", 7) for lang, n in (("é", 2), ("en", 200), ("de", 65), ("Z", 3)) for i in range(n)] + [
    (5, None, None, None, None, "?", 7), (None, "a", "en", 0, "", "?", 7), (9, "a", "en", 1, "x" * 100_000, "?", 7), (9, "a", "en", 1, "x", "?", 7),
    (9, "a", "en", 1, "x", "?", 7)]


@pytest.mark.parametrize("levels", [2, merkle_tree.LEVELS])
@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:2], ROWS[2:66], []], ids=["all", "one", "two", "64", "none"])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, rows, levels):
    monkeypatch.setattr(merkle_tree, "LEVELS", levels)
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    got = merkle_tree.merkle_proofs(docs, COLUMNS, presented={"n_chars": F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))})

    def tampered(row):
        change = row[0] is not None and row[3] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
        return (*row[:3], row[3] + 1, row[4]) if change else row

    want = expected(rows, tampered) if rows else []
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)
    assert len({r[-1] for r in want}) == (2 if len(rows) > 3 else len(want[:1]))


def test_unchanged_rows_are_verified(spark):
    assert merkle_tree.merkle_proofs(spark.createDataFrame(ROWS, SCHEMA), COLUMNS).where("NOT verified").count() == 0
