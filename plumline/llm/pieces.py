"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text is cut into segments at blanks, which no piece of the vocabulary spans.
The distinct segments of a chunk lie in one flat symbol array.  Each round
finds every segment's best pair with a segmented minimum, merges its leftmost
occurrence, and compacts the array; segments without a pair leave it.  This is
the order in which the sentencepiece library merges, so the ids are the same.

NULL encodes as empty text, and empty text as the end id alone.  Texts of any
length are encoded whole.  Column names of the input are kept; a column named
like the output column is replaced.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
NO_PAIR = np.int32(2**31 - 1)
# Odd multiplier that spreads pair keys over the slots of the merge table.
PAIR_HASH = 0x9E3779B97F4A7C15
# Segments with more symbols than this merge from a priority queue instead, as
# a merge round costs time in proportion to the longest segment.
LONG_SEGMENT = 256
# Characters encoded at a time, and distinct segments remembered by a task.
CHUNK_CHARS = 2_000_000
MEMO_SEGMENTS = 500_000


class PieceModel:
    """Vocabulary and merge table of a SentencePiece BPE model with byte fallback."""

    def __init__(self, pieces: list[str], scores: list[float], special: list[int],
                 byte_ids: list[int], end_id: int):
        self.end_id, self.size = end_id, len(pieces)
        self.byte_ids = np.array(byte_ids, np.int32)
        reserved = {*special, *byte_ids}
        self.ids = {p: i for i, p in enumerate(pieces) if i not in reserved}
        # Characters that only occur inside longer pieces get symbols past the vocabulary.
        self.chars = dict.fromkeys(c for p in self.ids for c in p)
        extra = [c for c in self.chars if c not in self.ids]
        self.symbols = self.ids | {c: self.size + k for k, c in enumerate(extra)}
        self.of_char = np.full(0x110000, -1, np.int32)
        for c in self.chars:
            self.of_char[ord(c)] = self.symbols[c]
        order = {s: k for k, s in enumerate(sorted({scores[i] for i in self.ids.values()},
                                                   reverse=True))}
        pairs = {}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[(left << 32) | right] = (order[scores[i]], i)
        self.pairs = pairs
        self._hash_pairs()
        texts = [b""] * self.size
        for piece, i in self.ids.items():
            texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(byte_ids):
            texts[i] = bytes([byte])
        self.text_len = np.array([len(t) for t in texts], np.int64)
        self.text_start = np.cumsum(self.text_len) - self.text_len
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file; refuses models whose rules this encoder does not follow."""
        import sentencepiece
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        n = range(sp.get_piece_size())
        probe = "ﬁ  x "
        if sp.normalize(probe) != (SPACE + probe).replace(" ", SPACE):
            raise ValueError(f"{path}: only models that keep texts as they are can be used")
        pieces = [sp.id_to_piece(i) for i in n]
        byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(not sp.is_byte(i) for i in byte_ids) or any(sp.is_unused(i) for i in n):
            raise ValueError(f"{path}: only models with byte fallback and no unused pieces")
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError(f"{path}: pieces may hold blanks only at their start")
        return cls(pieces, [sp.get_score(i) for i in n],
                   [i for i in n if sp.is_control(i) or sp.is_unknown(i)], byte_ids, sp.eos_id())

    def _hash_pairs(self) -> None:
        """Lay the pairs out in a table of slots, colliding ones in the next free slot."""
        bits = max(8, (4 * len(self.pairs)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys = np.full((1 << bits) + 64, -1, np.int64)
        self.ranks = np.full(len(self.keys), NO_PAIR)
        self.merged = np.zeros(len(self.keys), np.int32)
        self.probes = 1
        for key, (rank, into) in self.pairs.items():
            slot = first = (key * PAIR_HASH % 2**64) >> int(self.shift)
            while self.keys[slot] != -1:
                slot += 1
            self.keys[slot], self.ranks[slot], self.merged[slot] = key, rank, into
            self.probes = max(self.probes, slot - first + 1)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; NO_PAIR where the two do not merge."""
        key = (left.astype(np.int64) << 32) | right
        slot = ((key.view(np.uint64) * np.uint64(PAIR_HASH)) >> self.shift).view(np.int64)
        for _ in range(self.probes - 1):
            on = np.flatnonzero((self.keys[slot] != key) & (self.keys[slot] != -1))
            if not len(on):
                break
            slot[on] += 1
        return np.where((self.keys[slot] == key) & (key >= 0), self.ranks[slot],
                        NO_PAIR), self.merged[slot]

    def encode_segments(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all segments in one flat array, and the number of ids of each."""
        long = {k: s for k, s in enumerate(segments) if len(s) > LONG_SEGMENT}
        short = ["" if k in long else s for k, s in enumerate(segments)] if long else segments
        code = np.frombuffer("".join(short).encode("utf-32-le"), np.int32)
        seg = np.repeat(np.arange(len(short), dtype=np.int32), np.fromiter(map(len, short), np.int64, len(short)))
        # Characters outside the vocabulary are carried as negative code points.
        sym = self.of_char[code]
        sym = np.where(sym < 0, -1 - code, sym)
        done = [self._merge_rounds(sym, seg)]
        for k, s in long.items():
            own = self._merge_queue(s)
            done.append((own, np.full(len(own), k, np.int32)))
        sym, seg = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(seg, kind="stable")
        return self._with_bytes(sym[order], seg[order], len(segments))

    def _merge_rounds(self, sym: np.ndarray, seg: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        out_sym, out_seg = [], []
        if not len(sym):
            return sym, seg
        rank = np.full(len(sym), NO_PAIR)
        into = np.zeros(len(sym), np.int32)
        inside = np.flatnonzero(seg[:-1] == seg[1:])
        rank[inside], into[inside] = self._pair(sym[inside], sym[inside + 1])
        while len(sym):
            starts = np.flatnonzero(np.r_[True, seg[1:] != seg[:-1]])
            sizes = np.diff(np.r_[starts, len(seg)])
            best = np.minimum.reduceat(rank, starts)
            if (best == NO_PAIR).any():
                over = np.repeat(best == NO_PAIR, sizes)
                out_sym.append(sym[over])
                out_seg.append(seg[over])
                sym, seg, rank, into = sym[~over], seg[~over], rank[~over], into[~over]
                sizes, best = sizes[best != NO_PAIR], best[best != NO_PAIR]
                if not len(sym):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, sizes))
            at = hits[np.r_[True, seg[hits][1:] != seg[hits][:-1]]]
            sym[at] = into[at]
            keep = np.ones(len(sym), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))  # each earlier segment lost one symbol
            sym, seg, rank, into = sym[keep], seg[keep], rank[keep], into[keep]
            rank[at] = NO_PAIR
            left = np.concatenate([at, at[at > 0] - 1])
            left = left[left + 1 < len(sym)]
            left = left[seg[left] == seg[left + 1]]
            rank[left], into[left] = self._pair(sym[left], sym[left + 1])
        return np.concatenate(out_sym), np.concatenate(out_seg)

    def _merge_queue(self, segment: str) -> np.ndarray:
        """The same merges for one long segment, best pair first from a queue."""
        sym = [self.symbols.get(c, -1 - ord(c)) for c in segment]
        after = list(range(1, len(sym) + 1))
        before = list(range(-1, len(sym) - 1))
        queue = []

        def offer(i: int) -> None:
            if i >= 0 and (j := after[i]) < len(sym) and sym[i] >= 0 and sym[j] >= 0:
                if found := self.pairs.get((sym[i] << 32) | sym[j]):
                    heapq.heappush(queue, (found[0], i, sym[i], sym[j], found[1]))

        for i in range(len(sym)):
            offer(i)
        gone = [False] * len(sym)
        while queue:
            _, i, left, right, into = heapq.heappop(queue)
            j = after[i]
            if gone[i] or j >= len(sym) or sym[i] != left or sym[j] != right:
                continue
            sym[i], gone[j], after[i] = into, True, after[j]
            if after[j] < len(sym):
                before[after[j]] = i
            offer(i)
            offer(before[i])
        return np.array([s for s, g in zip(sym, gone) if not g], np.int32)

    def _with_bytes(self, sym: np.ndarray, seg: np.ndarray,
                    n: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters outside the vocabulary by the ids of their UTF-8 bytes."""
        unknown = np.flatnonzero((sym < 0) | (sym >= self.size))
        if len(unknown):
            inner = {v: ord(k) for k, v in self.symbols.items() if v >= self.size}
            odd, which = np.unique(sym[unknown], return_inverse=True)
            raw = [chr(-1 - s if s < 0 else inner[s]).encode() for s in odd.tolist()]
            size = np.ones(len(sym), np.int64)
            size[unknown] = np.array([len(b) for b in raw])[which]
            first = np.cumsum(size) - size
            sym, seg = np.repeat(sym, size), np.repeat(seg, size)
            table = np.zeros((len(raw), 4), np.int64)
            for k, b in enumerate(raw):
                table[k, :len(b)] = self.byte_ids[list(b)]
            for k in range(4):
                has = size[unknown] > k
                sym[first[unknown][has] + k] = table[which[has], k]
        return sym.astype(np.int32), np.bincount(seg, minlength=n)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Texts of consecutive runs of ids, as many ids each as ``sizes`` says."""
        length = self.text_len[ids]
        ends = np.cumsum(length)
        shift = np.repeat(self.text_start[ids] - (ends - length), length)
        raw = self.text_bytes[shift + np.arange(len(shift))].tobytes()
        stops = np.r_[0, ends][np.cumsum(sizes)].tolist()
        out, start = [], 0
        for stop in stops:
            own = raw[start:stop]
            # Encoding puts one blank before the text; decoding takes it off.
            out.append(_utf8(own[1:] if own[:1] == b" " else own))
            start = stop
        return out


def _utf8(raw: bytes) -> str:
    """Decode UTF-8; each byte that is part of no character becomes U+FFFD."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))


class _Numbers(dict):
    """Numbers keys from 0 as they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


class TextEncoder:
    """Encodes texts with a model, remembering the segments it has met."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbers()
        self.flat = np.zeros(0, np.int32)
        self.count = np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts, each with an end id, and the number of ids of each text."""
        if len(self.known) > MEMO_SEGMENTS:
            self._forget()
        before = len(self.known)
        numbers: list[int] = []
        sizes = []
        for text in texts:
            own = _segments(text)
            numbers += map(self.known.__getitem__, own)
            sizes.append(len(own))
        if len(self.known) > before:
            flat, count = self.model.encode_segments(
                [SPACE + s for s in islice(self.known, before, None)])
            self.flat = np.concatenate([self.flat, flat])
            self.count = np.concatenate([self.count, count])
        word = np.array(numbers, np.int64)
        first = np.cumsum(self.count) - self.count
        length = self.count[word]
        ends = np.cumsum(length)
        ids = self.flat[np.repeat(first[word] - (ends - length), length)
                        + np.arange(ends[-1] if len(ends) else 0)]
        stops = np.r_[0, ends][np.cumsum(sizes)]
        return (np.insert(ids, stops, self.model.end_id).astype(np.int32),
                np.diff(np.r_[0, stops]) + 1)


def _segments(text: str) -> list[str]:
    """Cut a text before each run of blanks; the first blank of each run is left out."""
    if not text:
        return []
    if "  " not in text and SPACE not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [s[1:] for s in re.findall(f"{SPACE}+[^{SPACE}]*",
                                      SPACE + text.replace(" ", SPACE))]


def _chunks(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose sizes add up to about ``most``."""
    start = total = 0
    for k, n in enumerate(sizes):
        if total and total + n > most:
            yield start, k
            start, total = k, 0
        total += n
    if start < len(sizes):
        yield start, len(sizes)


def _with_column(df: DataFrame, name: str, kind: T.DataType, source: str, keep: bool,
                 convert) -> DataFrame:
    """``df`` with column ``name``, made from column ``source`` a few rows at a time.

    ``convert`` turns a slice of the source column into the new column.  Slices
    hold about CHUNK_CHARS values, or one row where a single row holds more.
    """
    kept = [f for f in df.schema.fields if f.name != name and (keep or f.name != source)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = convert()
        for batch in batches:
            column = batch.column(source)
            size = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
            for a, b in _chunks(pc.fill_null(size(column), 0).to_pylist(), CHUNK_CHARS):
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(f.name).slice(a, b - a) for f in kept],
                     one(column.slice(a, b - a))], [*[f.name for f in kept], name])

    return df.mapInArrow(run, T.StructType([*kept, T.StructField(name, kind)]))


def encode_texts(df: DataFrame, model: PieceModel, text: str = "text", ids: str = "ids",
                 keep_text: bool = False) -> DataFrame:
    """Replace the text column by an array of token ids that ends with the end id."""
    def convert():
        encoder = TextEncoder(model)

        def one(column: pa.Array) -> pa.Array:
            flat, count = encoder.encode([t or "" for t in column.to_pylist()])
            return pa.ListArray.from_arrays(
                pa.array(np.r_[0, np.cumsum(count)], pa.int32()), pa.array(flat, pa.int32()))
        return one

    return _with_column(df, ids, T.ArrayType(T.IntegerType()), text, keep_text, convert)


def decode_ids(df: DataFrame, model: PieceModel, ids: str = "ids", text: str = "text",
               keep_ids: bool = True) -> DataFrame:
    """Add the text that each array of token ids stands for; NULL decodes to empty text."""
    def convert():
        def one(column: pa.Array) -> pa.Array:
            sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            return pa.array(model.decode(column.flatten().to_numpy(), sizes), pa.string())
        return one

    return _with_column(df, text, T.StringType(), ids, keep_ids, convert)


def token_digests(df: DataFrame, model: PieceModel) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of the decoded text.

    A proof that a tokenised corpus can be turned back into its texts, and a
    key to compare two tokenised copies by.
    """
    tokens = encode_texts(df.select("doc_id", "text"), model)
    return decode_ids(tokens, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
