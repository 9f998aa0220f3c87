"""SentencePiece (BPE) encoding of text columns by suffix arrays, and decoding.

The distinct words of a batch are joined into one text whose suffixes are sorted. A binary search
finds every vocabulary piece's range of occurrences there; each occurrence is an edge from its start to
its end. Edges are sorted by position and relaxed from left to right. For BPE the path is not the one with
the best sum: of the edges that end at a position, the right one is the one whose piece can
stand beside the piece before it, that is, no merge would have joined characters across their border.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.llm.encoding import gather, text_slices

SPACE = "▁"
KEY_CHARACTERS = 4  # characters of 16 bits in one sort key
NEVER = 1 << 40
REMEMBERED_PAIRS = 1 << 21
# Distinct words are indexed in blocks of about this many characters, and texts are taken in slices of so
# many bytes; both bound a task's memory.
BLOCK_CHARACTERS = 400_000
SLICE_BYTES = 16 << 20
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceIndex:
    """The vocabulary of a SentencePiece BPE model, prepared for matching."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.model, size = model, model.get_piece_size()
        usual = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.id = {self.pieces[i]: i for i in usual}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.raw = [p.encode() if p in self.id else b"" for p in self.pieces]
        for byte, i in enumerate(self.byte_ids.tolist()):
            self.raw[i] = bytes([byte])
        order = sorted(usual, key=lambda i: (-model.get_score(i), i))
        self.rank = np.full(size + 1, NEVER)  # when a merge makes the piece; the last entry is an unknown character
        self.rank[order] = np.arange(len(order))
        # The two parts whose merge makes each piece; -1 for characters. A piece that merging its own
        # characters does not give never occurs in an encoding.
        self.left, self.right = np.full(size + 1, -1), np.full(size + 1, -1)
        reachable = []
        for i in usual:
            parts = self._merge(self.pieces[i])
            if parts is not None:
                reachable.append(i)
                if parts:
                    self.left[i], self.right[i] = parts
        joins = {self.id[p[:k]] * (size + 1) + self.id[p[k:]]: self.rank[i] for p, i in self.id.items()
                 for k in range(1, len(p)) if p[:k] in self.id and p[k:] in self.id}
        self.join_keys = np.array(sorted(joins))
        self.join_ranks = np.array([joins[k] for k in self.join_keys.tolist()])
        characters = sorted({c for p in self.id for c in p})
        self.code = np.zeros(0x110000, np.uint16)  # 0: in no piece
        self.code[[ord(c) for c in characters]] = np.arange(2, len(characters) + 2)
        # Longer pieces than characters in the keys do not occur: keys cover the longest piece.
        self.longest = max(map(len, self.id))
        self.n_keys = -(-self.longest // KEY_CHARACTERS)
        self.found = np.array(reachable)
        self.lengths = np.array([len(self.pieces[i]) for i in reachable])
        codes = np.zeros((len(reachable), self.n_keys * KEY_CHARACTERS), np.uint16)
        for row, i in enumerate(reachable):
            codes[row, :self.lengths[row]] = self.code[[ord(c) for c in self.pieces[i]]]
        self.low = self._keys(codes)
        for row, n in enumerate(self.lengths):
            codes[row, n:] = 0xFFFF
        self.high = self._keys(codes)
        self.pair_keys = np.full(REMEMBERED_PAIRS, -1)
        self.pair_valid = np.zeros(REMEMBERED_PAIRS, bool)

    @staticmethod
    def _keys(codes: np.ndarray) -> np.ndarray:
        """Rows of 16-bit codes as rows of 64-bit numbers of the same order."""
        return np.ascontiguousarray(codes.astype(">u2")).view(">u8").astype(np.uint64)

    def _merge(self, piece: str) -> tuple[int, ...] | None:
        """The last two parts that merging the characters of ``piece`` joins, () for one character."""
        parts = list(piece)
        last: tuple[int, ...] = ()
        while len(parts) > 1:
            ranks = [self.rank[self.id[a + b]] if a + b in self.id else NEVER for a, b in zip(parts, parts[1:])]
            k = int(np.argmin(ranks)) if len(ranks) > 1 else 0
            if ranks[k] == NEVER:
                return None
            last = (self.id.get(parts[k], -1), self.id.get(parts[k + 1], -1))
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return last

    def _can_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether piece ``b`` can stand after piece ``a``: no part at the end of ``a`` and part at the start of
        ``b`` would merge before both are merged into larger parts of their own piece."""
        size = len(self.rank)
        valid = np.ones(len(a), bool)
        x, y = a.copy(), b.copy()
        x_ends, y_ends = np.full(len(a), NEVER), np.full(len(a), NEVER)  # when x and y are merged away
        active = np.arange(len(a))
        while len(active):
            i = active
            key = x[i] * size + y[i]
            at = np.minimum(np.searchsorted(self.join_keys, key), len(self.join_keys) - 1)
            joined = np.where(self.join_keys[at] == key, self.join_ranks[at], NEVER)
            crossing = (joined < x_ends[i]) & (joined <= y_ends[i]) & (joined < NEVER)
            valid[i[crossing]] = False
            # Undo the later of the two merges.
            made_x = np.where(self.left[x[i]] >= 0, self.rank[x[i]], -1)
            made_y = np.where(self.left[y[i]] >= 0, self.rank[y[i]], -1)
            undo_x = ~crossing & (made_x >= made_y) & (made_x >= 0)
            undo_y = ~crossing & (made_y > made_x)
            j = i[undo_x]
            x_ends[j], x[j] = made_x[undo_x], self.right[x[j]]
            j = i[undo_y]
            y_ends[j], y[j] = made_y[undo_y], self.left[y[j]]
            active = i[undo_x | undo_y]
        return valid

    def can_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``_can_follow`` with a memory of pairs."""
        key = a * len(self.rank) + b
        slot = (key * 0x9E3779B1 >> 7) & (REMEMBERED_PAIRS - 1)
        new = np.flatnonzero(self.pair_keys[slot] != key)
        valid = self.pair_valid[slot]
        if len(new):
            keys, back = np.unique(key[new], return_inverse=True)
            fresh = self._can_follow(keys // len(self.rank), keys % len(self.rank))
            valid[new] = fresh[back]
            self.pair_keys[slot[new]], self.pair_valid[slot[new]] = key[new], valid[new]
        return valid

    def occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and vocabulary row of every occurrence of a piece in ``codes``."""
        n, width = len(codes), self.n_keys * KEY_CHARACTERS
        padded = np.concatenate([codes, np.zeros(width, np.uint16)]).astype(np.uint64)
        four = sum(padded[k:len(padded) - 3 + k] << np.uint64(48 - 16 * k) for k in range(KEY_CHARACTERS))
        keys = [four[KEY_CHARACTERS * k:KEY_CHARACTERS * k + n] for k in range(self.n_keys)]
        suffixes = np.lexsort(keys[::-1])

        def search(wanted: np.ndarray, after: bool) -> np.ndarray:
            """Binary search of all pieces at once in the sorted suffixes."""
            low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), n)
            while (open_ := low < high).any():
                middle = (low + high) // 2
                at = suffixes[np.minimum(middle, n - 1)]
                less, same = np.zeros(len(wanted), bool), np.ones(len(wanted), bool)
                for k in range(self.n_keys):
                    key = keys[k][at]
                    less |= same & (key < wanted[:, k])
                    same &= key == wanted[:, k]
                right = open_ & (less | same if after else less)
                low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
            return low

        first, end = search(self.low, False), search(self.high, True)
        return gather(suffixes, first, end - first), np.repeat(np.arange(len(first)), end - first)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in order, and the number of ids of each. A word holds no space mark after
        another character."""
        text = "\n".join(words) + "\n"
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.code[points]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        codes[ends] = 1  # between words; no piece holds it
        start, row = self.occurrences(codes)
        # Characters outside the vocabulary are edges of their own.
        unknown = np.flatnonzero(codes == 0)
        piece = np.concatenate([self.found[row], np.full(len(unknown), len(self.rank) - 1)])
        start, length = np.concatenate([start, unknown]), np.concatenate([self.lengths[row], np.ones(len(unknown), np.int64)])
        end = start + length
        word_start = np.repeat(ends - sizes, sizes + 1)
        step = end - word_start[start]
        order = np.argsort(step, kind="stable")
        piece, start, end = piece[order], start[order], end[order]
        cuts = np.concatenate([[0], np.cumsum(np.bincount(step))])
        last, before = np.full(len(codes) + 1, -1), np.zeros(len(codes) + 1, np.int64)
        for a, b in zip(cuts, cuts[1:]):  # relax the edges that end after one character, then two, ...
            if a < b:
                previous = last[start[a:b]]
                first = start[a:b] == word_start[start[a:b]]
                fits = first.copy()
                later = np.flatnonzero(~first & (previous >= 0))
                fits[later] = self.can_follow(previous[later], piece[a:b][later])
                last[end[a:b][fits]], before[end[a:b][fits]] = piece[a:b][fits], start[a:b][fits]
        # Walk back from the words' ends; mark where pieces start.
        chosen = np.full(len(codes), -1)
        at, begin = ends.copy(), ends - sizes
        while len(at):
            go = at > begin
            at, begin = at[go], begin[go]
            chosen[before[at]] = last[at]
            at = before[at]
        places = np.flatnonzero(chosen >= 0)
        ids = chosen[places]
        other = ids == len(self.rank) - 1
        if other.any():  # the UTF-8 bytes of each unknown character
            raw = [self.byte_ids[list(chr(p).encode("utf-8", "surrogatepass"))] for p in points[places[other]]]
            counts = np.ones(len(ids), np.int64)
            counts[other] = list(map(len, raw))
            places, spread = np.repeat(places, counts), np.repeat(ids, counts)
            spread[np.repeat(other, counts)] = np.concatenate(raw)
            ids = spread
        return ids.astype(np.int32), np.bincount(np.searchsorted(ends, places), minlength=len(words))

    def _encode_lists(self, lists: pa.ListArray, before: str) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the lists of words, each word with ``before`` in front, and the number of ids of each list."""
        coded = lists.flatten().dictionary_encode()
        words = [before + w if w else "" for w in coded.dictionary.to_pylist()]
        block = np.cumsum([len(w) for w in words]) // BLOCK_CHARACTERS
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(words)]
        parts = [self.encode_words(words[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]
        if not parts:
            return np.empty(0, np.int32), np.zeros(len(lists), np.int64)
        ids, sizes = (np.concatenate(x) for x in zip(*parts))
        index = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[index])])
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return gather(ids, (np.cumsum(sizes) - sizes)[index], sizes[index]), np.diff(ends[offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and the number of ids of each text (null: none)."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        # Spaces that do not simply stand between two words belong to the word after them.
        odd = pc.match_substring_regex(texts, f"  |{SPACE}|^ | $")
        plain = self._encode_lists(pc.split_pattern(pc.if_else(odd, "", texts), " "), SPACE)
        rows = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        if not len(rows):
            return plain
        marked = [_WORDS.findall(SPACE + t.replace(" ", SPACE)) for t in texts.take(pa.array(rows)).to_pylist()]
        others = self._encode_lists(pa.array(marked, pa.list_(pa.string())), "")
        starts, counts = np.cumsum(plain[1]) - plain[1], plain[1].copy()
        starts[rows], counts[rows] = len(plain[0]) + np.cumsum(others[1]) - others[1], others[1]
        return gather(np.concatenate([plain[0], others[0]]), starts, counts), counts

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: pieces and byte pieces joined, the leading space removed."""
        return b"".join([self.raw[i] for i in ids]).decode("utf-8", "replace").replace(SPACE, " ")[1:]


@functools.lru_cache(maxsize=2)
def piece_index(path: str) -> PieceIndex:
    """This worker's index of the model in ``path``."""
    return PieceIndex(path)


def encode_pieces(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and ids (array of int) of every row, as the model's own encoder gives them.

    Null and empty texts have no ids; white space is kept as it is; repeated rows and null ids are encoded
    like others; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids, counts = piece_index(model).encode(part.column("text"))
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids))],
                                                 ["doc_id", "ids"])

    return rows.mapInArrow(encode, f"doc_id {id_type}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """The rows of ``encoded`` (doc_id, ids) with the text of their ids; a null list gives an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = piece_index(model)
        for batch in batches:
            texts = [index.decode(ids.as_py() or []) for ids in batch.column("ids")]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids array<int>, text string")
