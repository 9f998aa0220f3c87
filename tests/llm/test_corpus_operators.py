"""The corpus operators on small made-up texts, against plain Python versions of the same rules."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from edupanel.llm import (components, exact_copies, language_model, licences, packing, piece_index, simhash,
                          text_rules, token_files, weak_labels)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, hash string"
PROSE = "The river bends north of the old mill, and two boats wait there until the morning fog has gone. "
# Null, empty and blank texts, odd white space, repeated rows and ids, other scripts, one long text.
TEXTS = [(1, PROSE * 2), (2, (PROSE * 2).upper()), (2, None), (3, ""), (4, " \t\n "), (5, "a  b \n c\r\n"), (6, "é É ß 日本 𝄞"),
         (7, PROSE), (7, PROSE), (None, "one two"), (8, "word " * 3000), (9, "x" * 5000), (10, "don't\xa0stop <|endoftext|>"),
         (11, "one<|endoftext|>two three")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", None, 0, "no", "?") for i, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs, empty):
    for content_hash in (F.md5, lambda text: F.substring(text, 1, 1)):  # the second one collides
        rows = exact_copies.exact_duplicates(docs, content_hash=content_hash).collect()
        sizes = Counter(low(t) for _, t in TEXTS)
        assert sorted(r.group_size for r in rows) == sorted(sizes[low(t)] for _, t in TEXTS)
        assert {r.keep_id for r in rows if r.doc_id == 1} == {2}
    assert exact_copies.drop_exact_duplicates(docs).count() == len(sizes)
    assert exact_copies.drop_exact_duplicates(docs).columns == docs.columns
    assert exact_copies.exact_duplicates(empty).count() == 0


def test_near_copies(docs, empty):
    values = [0, 1, 3, 7, 0xFF, 0x0101, 1 << 60]  # all but 0xFF hang together by steps of one or two bits
    rows = docs.sparkSession.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in components.connected_components(simhash.fingerprint_links(rows)).collect()}
    assert roots == {v: 0 for v in values if v != 0xFF}
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(1, 1), (2, 1), (2, 2), (3, 2), (4, 2), (9, 9)} <= groups
    assert simhash.near_duplicates(empty).count() == 0


def test_near_copies_keep_one_row_of_each_group(spark):
    other = "Seven engineers measured how the bridge moved while heavy trains crossed it at different speeds."
    rows = [(1, PROSE), (1, other), (None, PROSE.replace("fog", "FOG")), (None, "one two three"), (None, "four five six"), (2, other)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], rows[1], rows[3], rows[4]])


def test_each_document_goes_by_its_own_verdict(spark):
    good = [" ".join(f"{a}{b}" for a in ("mill", "boat", "fog", "tide", "oak", "rain", "hill", "barn") for b in "aeiouyst") + f" end{i}" for i in range(30)]
    noise = "### $$$ %%% x&&& !!! " * 30
    rows = [(None if i % 2 else 7, text, "en", "web") for i, text in enumerate(good)] + [(None, noise, "en", "web"), (7, noise, "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for stage in (corpus_pipeline.quality_rules, corpus_pipeline.quality_classifier):
        assert Counter(r.text for r in stage(spark, docs, "").collect()) == Counter(good)


def test_text_statistics(docs, empty):
    for row in text_rules.quality_rules(docs).collect():
        words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in TEXTS if i == row.doc_id]
        assert row.n_words in map(len, words) and row.base_failed >= (row.n_words < 50)
    long = next(r for r in text_rules.quality_rules(docs).collect() if r.doc_id == 8)
    assert long.n_repeat_words == 3000 and long.base_failed and not long.kept
    assert text_rules.quality_rules(empty).count() == 0


def test_a_small_language_is_judged_by_its_own_centre(spark):
    draw = np.random.default_rng(3)
    text = lambda low, high: " ".join("".join(draw.choice(list("aeiklmnostu"), n)) for n in draw.integers(low, high, 80))
    rows = [(i, text(2, 8), "en", "web") for i in range(600)] + [(1000 + i, text(8, 16), "fi", f"s{i % 2}") for i in range(40)]
    rows.append((2000, text(8, 16).replace(" ", " #$% "), "fi", "s0"))  # made-up noise
    judged = text_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in judged if r.doc_id >= 1000 and not r.kept} == {2000}


def test_classifier_separates_noise(spark, empty):
    noise = ["BUY!! NOW!! " * 30, "cheap | pills | offer | " * 20, "### $$$ %%% x&&& " * 30]
    rows = [(i, PROSE + f"Boat {i} left.") for i in range(60)] + [(100 + i, noise[i % 3] + str(i)) for i in range(15)]
    kept = {r.doc_id: r.kept for r in weak_labels.classify_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(kept[i] == (i < 100) for i in kept)
    assert weak_labels.classify_quality(empty).count() == 0


def test_language_model_beats_unigrams_and_counts_exactly(spark, empty):
    texts = [("en", "the cat sat on the mat and the dog ran"), ("fr", "le chat est sur la table et le chien court")]
    rows = [(i, " ".join([texts[i % 2][1]] * 5), texts[i % 2][0]) for i in range(200)]
    got = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert all(r.n_known == r.n_tokens == 51 for r in got) and len({r.train_tokens for r in got}) == 1
    assert got[0].train_tokens == 51 * sum(not r.held_out for r in got)
    assert all(r.score > r.base_score for r in got if r.held_out)
    assert language_model.score_documents(empty).count() == 0


def test_token_files_round_trip(docs, empty):
    model = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    want = Counter((i, tuple(model.encode(t or "", add_special_tokens=False).ids) + (2,)) for i, t in TEXTS)
    for bits in (False, True):
        manifest = token_files.write_token_files(docs, tokenizer("byte_bpe_50k.json"), 2, bits=bits)
        rows = token_files.read_token_files(manifest).orderBy("start").collect()
        assert Counter((r.id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows) == want
        assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()
    assert token_files.read_token_files(token_files.write_token_files(empty, tokenizer("byte_bpe_50k.json"), 2)).count() == 0


def test_packing_fills_sequences_without_gaps(docs, empty):
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), 2, 64).collect()
    places: dict[int, list] = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        ends = np.cumsum([0, *[n for _, n in sorted(pieces)]])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64
    assert packing.pack_documents(empty, tokenizer("byte_bpe_50k.json"), 2).count() == 0


def test_packing_plan_is_tight():
    counts = np.bincount(np.random.default_rng(1).integers(1, 1025, 20_000), minlength=1025)
    used = sum(times for times, _ in packing.plan_packing(counts))
    assert used <= 1.02 * (counts @ np.arange(1025)) / 1024


def test_pieces_equal_the_models_own(docs, empty):
    path = tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [t for _, t in TEXTS]
    ids, counts = piece_index.piece_index(path).encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [model.encode(t or "") for t in texts]
    decoded = piece_index.decode_pieces(piece_index.encode_pieces(docs, path), path).collect()
    assert Counter(r.text for r in decoded) == Counter(t or "" for t in texts)
    assert piece_index.encode_pieces(empty, path).count() == 0


def test_licences(spark, empty):
    mit = dict(licences.KNOWN_LICENCES[:1])["MIT"]
    rows = [(1, "Copyright (c) 2020 A. Person\n" + mit.upper().replace("LICENSE", "LICENCE")), (2, "Story.\nReleased under the MIT licence"),
            (3, "It was released under the MIT License."), (4, None), (5, "!!")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line or 0, r.license_id) for r in found) == [(1, 0, "MIT"), (2, 2, "MIT")]
    assert licences.scan_licences(empty).count() == 0


def test_whole_licence_files(spark):
    known = licences.known_licences()
    text = lambda name: max((t for i, t in known if i == name), key=len)
    mit = "MIT License\n\nCopyright (c) 2021 A. Person\n\n" + dict(licences.KNOWN_LICENCES[:1])["MIT"]
    bsd = "BSD 3-Clause License\n\nCopyright (c) 2021, A. Person\nAll rights reserved.\n" + text("BSD-3-Clause").split("reserved.")[1] \
        .replace("the University", "the copyright holder").replace("REGENTS AND", "COPYRIGHT HOLDERS AND").replace("REGENTS OR", "COPYRIGHT HOLDER OR") \
        .replace("its contributors", "its\n   contributors").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    want = {"MIT": mit, "BSD-3-Clause": bsd} | {i: text(i) for i in ("Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "BSD-2-Clause")}
    rows = [*want.items(), ("title", "MIT License"), ("more", mit + "\nNot for ships.")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).where("line IS NULL").collect()
    assert sorted((r.doc_id, r.license_id) for r in found) == sorted((i, i) for i in want)


