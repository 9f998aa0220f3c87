"""Whole results of the corpus operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from edupanel.llm import exact_copies, language_model, packing, simhash, text_rules

# The last columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, words int, hash string, id int"
PROSE = "The river bends north of the old mill, and two boats wait there until the morning fog has gone away"
TEXTS = [
    PROSE, PROSE.upper(), PROSE, PROSE + " again", None, "", " \t\n ", "a  b \n c\r\n", "one two", "One two", "é É ß 日本 𝄞", "don't\xa0stop <|endoftext|> now",
    "same line here\n" * 40, "# $ % " * 30, "word " * 3000, "x" * 5000, "\n".join(f"{PROSE} number {i}" for i in range(30)), "İstanbul ǅ K ſ",
    *(f"{PROSE} with one other ending {i}" for i in range(12))]
ROWS = [(3 * i % 31, text) for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "web", 0, "?", 0, "?", 0) for i, t in ROWS], SCHEMA)


def low(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies(docs):
    groups: dict[str, list[int]] = {}
    for i, text in ROWS:
        groups.setdefault(low(text), []).append(i)
    want = [(i, max(same), len(same), i == max(same), hashlib.sha256(text.encode()).hexdigest()) for text, same in groups.items() for i in same]
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, exact_copies.exact_duplicates(docs).select(columns).collect())) == sorted(want)


def test_text_statistics(docs):
    def statistics(text):
        found = words(text)
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
                len(found) < 50 or 100 * len(repeated) > 50 * len(found))

    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = text_rules.quality_rules(docs).select(*columns, "kept").collect()
    assert sorted(tuple(r)[:-1] for r in got) == sorted((i, *statistics(text)) for i, text in ROWS)
    assert not any(r.kept and r.base_failed for r in got)


def test_unigram_scores(docs):
    tokens = {i: [*words(low(text)), "\n"] for i, text in ROWS}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    counts = Counter(t for i, found in tokens.items() if not held_out[i] for t in found)
    total = sum(counts.values())
    log = lambda t: math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
    got = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    assert len(got) == len(ROWS)
    for i, found in tokens.items():
        known = sum(counts[t] > 0 for t in found)
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (held_out[i], len(found), known, total)
        assert got[i].base_score == pytest.approx(sum(map(log, found))) and got[i].score < 0


def test_packed_pieces(docs):
    path, limit = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 64
    model = Tokenizer.from_file(path)
    pieces: dict[int, list] = {}
    for r in packing.pack_documents(docs, path, 2, limit).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    for i, text in ROWS:
        found = sorted(pieces.pop(i), key=lambda r: r.piece)
        ids = model.encode(text or "", add_special_tokens=False).ids + [2]
        assert b"".join(r.ids for r in found) == np.array(ids, "<u4").tobytes()
        assert [r.piece for r in found] == list(range(len(found)))
        assert [r.start for r in found] == [0, *np.cumsum([r.length for r in found])[:-1]]
        assert len(found) == -(-len(ids) // limit) and all(r.length == limit for r in found[1:])
    assert not pieces


def test_fingerprints_and_their_groups(docs):
    def fingerprint(text):
        found = words(low(text))
        shingles = [" ".join(found[i:i + 3]) for i in range(len(found) - 2)] or [" ".join(found)] * bool(found)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text in ROWS}
    group = {i: i for i in prints}
    for _ in prints:  # the smallest id spreads along the links
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    got = simhash.near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, got)) == sorted((i, f"{prints[i]:016x}", group[i]) for i in prints)
    assert len(set(group.values())) < len(prints)


def test_pipeline(spark, tmp_path):
    draw = np.random.default_rng(4)
    text = lambda: " ".join("".join(draw.choice(list("aeioulnrst"), draw.integers(2, 8))) for _ in range(90)) + "."
    clean = [text() for _ in range(120)]
    rows = [*clean, clean[0], clean[0].upper(), clean[1] + " ", "too short", None, "BUY $$$ NOW " * 60]
    table = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(rows)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, found in (("some", table), ("none", [])):
        spark.createDataFrame(found, schema).write.parquet(str(tmp_path / name / "documents.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path / "some")).select("doc_id").distinct().collect()}
    assert kept - {120, 121, 122} | {0, 1} == set(range(120)) and len(kept) == 120
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
