"""Byte-level BPE encoding of Arrow text columns that merges each distinct word once.

Running text repeats its words. A batch is cut at its single spaces, the distinct words are
encoded, and their ids are gathered back in text order. The cut is exact for byte-level
BPE: its splitting pattern never lets a token cross from a visible character into a space.
A text where a space meets other white space, or that holds the name of an added token, is encoded whole.

The vocabulary comes from a ``tokenizers`` file and that library encodes the whole texts.
Distinct words go through ``tiktoken`` with the same vocabulary: the ids are the same, at
about a fifth of the CPU time.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Texts are encoded in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 32 << 20
# The split of byte-level BPE: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Stands between distinct words that are encoded in one call; a token of its own there.
MARK = "\r"


def character_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: a byte that is
    visible in Latin-1 is its own character, the others follow in order from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``size`` bytes of ``column``, at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The segments ``values[start : start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


class BatchEncoder:
    """Encodes batches of texts with the byte-level BPE tokenizer stored in ``path``.

    The name of an added token inside a text becomes that token, as the library has it by default.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallelism
        self.tokenizer = Tokenizer.from_file(path)
        of = character_bytes()
        ranks = {bytes(of[c] for c in token): i
                 for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if set(token) <= of.keys()}
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = {token: i for token, i in ranks.items() if token not in {name.encode() for name in self.added}}
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.mark = self.words.encode_single_token(MARK)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in order, each with a space before it, and their numbers."""
        ids = self.words.encode_to_numpy(" " + (MARK + " ").join(words) + MARK, disallowed_special=())
        ends = np.flatnonzero(ids == self.mark)
        if len(ends) != len(words):
            raise ValueError("a word holds the mark between words")
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and the number of ids of each text (null: none)."""
        n = len(texts)
        if n == 0:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        parts = pc.split_pattern(texts, " ")
        offsets = parts.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        coded = parts.flatten().dictionary_encode()
        index = coded.indices.to_numpy().astype(np.int64)
        distinct = coded.dictionary
        # A word that is empty or has white space at an end merges with the space beside it.
        blank = r"[\s\v\x1c-\x1f\x{85}\pZ]"
        flag = lambda pattern: pc.match_substring_regex(distinct, pattern).to_numpy(zero_copy_only=False)
        apart = flag(rf"^$|^{blank}|{blank}$|{MARK}")
        unsafe, first = apart[index], offsets[:-1]  # the first word of a text has no space before it
        unsafe[first] = flag(rf"{blank}$")[index[first]] & (np.diff(offsets) > 1)
        row = np.repeat(np.arange(n), np.diff(offsets))
        whole = np.zeros(n, bool)
        whole[row[unsafe]] = True
        for name in self.added:
            whole |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        heads = distinct.take(pa.array(index[first])).to_pylist()
        place = np.cumsum(~apart) - 1
        ids, lengths = self._encode_words(distinct.filter(pa.array(~apart)).to_pylist())
        index = place[index]
        index[first] = len(lengths) + np.arange(n)
        head_ids = [np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
                    if whole[i] else self.words.encode_to_numpy(head, disallowed_special=())
                    for i, head in enumerate(heads)]
        ids = np.concatenate([ids, *head_ids])
        lengths = np.concatenate([lengths, np.fromiter(map(len, head_ids), np.int64, n)])
        starts = np.cumsum(lengths) - lengths
        keep = ~whole[row]
        keep[first] = True
        index, row = index[keep], row[keep]
        counts = np.bincount(row, weights=lengths[index], minlength=n).astype(np.int64)
        return gather(ids, starts[index], lengths[index]), counts


@functools.lru_cache(maxsize=2)
def batch_encoder(path: str) -> BatchEncoder:
    """This worker's encoder for the tokenizer in ``path``."""
    return BatchEncoder(path)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text, and the new counts."""
    return np.insert(ids, np.cumsum(counts), np.uint32(end_id)), counts + 1
