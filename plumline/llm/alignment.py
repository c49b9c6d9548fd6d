"""Alignment of two tokenizers' tokens over the same text, and how well their ids agree.

A byte-level vocabulary cuts the text one way, a SentencePiece vocabulary
another.  Both are laid over the text's bytes: the start of each token finds
the token of the other side that covers it, and both directions together give
all overlaps.  Where two tokens end together, a group of tokens ends on both
sides.  The last tokens of a group are linked, and links are counted over the
whole corpus, so that each text shows how typical its links are.

The counts are gathered in chunks of neighbouring texts.  A chunk asks for each
of its linked id pairs once, so frequent pairs do not load any one task.

SentencePiece puts a blank before the text, so the byte-level side gets one as
well.  NULL and empty texts have no tokens, and neither have texts that a
tokenizer does not keep byte for byte, such as those that hold its sign for a
blank.  Repeated rows and ids are documents of their own, and texts of any
length are aligned whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import batched, chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumline.llm.common import stored
from plumline.llm.pieces import MEMO_SEGMENTS, PieceModel, TextEncoder, _Numbers
from plumline.llm.words import slices

CHUNK_BYTES = 1_000_000
BEFORE_WORD = re.compile(r" (?=\S)")
COUNTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long"


class TokenTable:
    """What each token id stands for: its bytes, and its digits followed by one of two marks."""

    def __init__(self, texts: list[bytes], marks: str):
        self.size = np.array([len(t) for t in texts], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.digits = np.array([[f"{i}{m}" for m in marks] for i in range(len(texts))], object)

    def join(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of consecutive tokens."""
        return self.data[ranges(self.start[ids], self.size[ids])]


class ByteLevelEncoder:
    """Encodes texts, each with a blank before it, with a byte-level BPE vocabulary.

    The vocabulary's own split never joins a word with what stands before the
    blank in front of it, so such parts are encoded once and remembered.
    """

    def __init__(self, config: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(config)
        self.tokenizer.encode_special_tokens = True
        entries = self.tokenizer.get_vocab()
        plain = byte_letters()
        texts = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            texts[i] = bytes(plain[c] for c in entry if c in plain)
        self.table = TokenTable(texts, ",|")
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbers()
        self.flat, self.count = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts, and the number of ids of each; empty texts have none."""
        if len(self.known) > MEMO_SEGMENTS:
            self._forget()
        before = len(self.known)
        numbers: list[int] = []
        stops = [0]
        for text in texts:
            if text:
                blanks, *words = BEFORE_WORD.split(" " + text)
                if blanks:
                    numbers.append(self.known[blanks[1:]])
                numbers += map(self.known.__getitem__, words)
            stops.append(len(numbers))
        if len(self.known) > before:
            # The library's encodings take far more memory than their ids.
            new = [e.ids for words in batched(islice(self.known, before, None), 1000)
                   for e in self.tokenizer.encode_batch_fast([" " + w for w in words],
                                                             add_special_tokens=False)]
            self.flat = np.r_[self.flat, np.fromiter(chain.from_iterable(new), np.int32)]
            self.count = np.r_[self.count, np.fromiter(map(len, new), np.int64, len(new))]
        word = np.array(numbers, np.int64)
        count = self.count[word]
        ids = self.flat[ranges((np.cumsum(self.count) - self.count)[word], count)]
        return ids, np.diff(np.r_[0, np.cumsum(count)][stops])


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of several runs in one array."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share bytes, as row numbers of both sides, in text order.

    Both sides have columns ``doc`` and ``at``, the token's first byte.
    """
    a, b = a.assign(a=np.arange(len(a))), b.assign(b=np.arange(len(b)))
    from_a = pd.merge_asof(a, b, on="at", by="doc")
    from_b = pd.merge_asof(b, a, on="at", by="doc")
    # Tokens that start together have found each other twice.
    from_b = from_b[a["at"].to_numpy()[from_b["a"].to_numpy()] != from_b["at"].to_numpy()]
    first, second = (np.concatenate([from_a[c].to_numpy(), from_b[c].to_numpy()]) for c in "ab")
    order = np.argsort(first + second, kind="stable")
    return first[order], second[order]


class Aligner:
    """Aligns texts between a byte-level vocabulary and a SentencePiece vocabulary.

    Tasks of one Python worker share it, and with it the words its encoders remember.
    """

    def __init__(self, byte_level: str, pieces: PieceModel):
        self.byte_level, self.pieces = byte_level, pieces

    @cached_property
    def encoders(self) -> tuple[ByteLevelEncoder, TextEncoder, TokenTable]:
        p = self.pieces
        texts = [p.text_bytes[s:s + n].tobytes()
                 for s, n in zip(p.text_start.tolist(), p.text_len.tolist())]
        return ByteLevelEncoder(self.byte_level), TextEncoder(p), TokenTable(texts, ",;")

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """Token counts, groups and links of some texts, and how often each linked id pair occurs."""
        left, right, table_b = self.encoders
        table_a = left.table
        a, n_a = left.encode(texts)
        b, n_b = right.encode(texts)
        b, n_b = np.delete(b, np.cumsum(n_b) - 1), n_b - 1  # without the end ids

        # Texts that either side changes lose all their tokens.
        kept = np.array([t != "" for t in texts], bool)
        raw = [(" " + t).encode() for t in texts]
        for ids, counts, table in ((a, n_a, table_a), (b, n_b, table_b)):
            joined = table.join(ids)
            stops = np.r_[0, np.cumsum(table.size[ids])][np.r_[0, np.cumsum(counts)]].tolist()
            kept &= [joined[x:y].tobytes() == own for x, y, own in zip(stops, stops[1:], raw)]
        if not kept.all():
            a, b = a[np.repeat(kept, n_a)], b[np.repeat(kept, n_b)]
            n_a, n_b = n_a * kept, n_b * kept

        docs = np.arange(len(texts))
        end_a, end_b = np.cumsum(table_a.size[a]), np.cumsum(table_b.size[b])
        link_a, link_b = overlaps(
            pd.DataFrame({"doc": np.repeat(docs, n_a), "at": end_a - table_a.size[a]}),
            pd.DataFrame({"doc": np.repeat(docs, n_b), "at": end_b - table_b.size[b]}))
        together = end_a[link_a] == end_b[link_b]
        link_a, link_b = link_a[together], link_b[together]

        # Groups end at links.  A group's tokens of the first side come before those of the second.
        first_a, first_b = np.r_[0, link_a + 1], np.r_[0, link_b + 1]
        last_a, last_b = np.zeros(len(a), np.int8), np.zeros(len(b), np.int8)
        last_a[link_a] = last_b[link_b] = 1
        out = np.empty(len(a) + len(b), object)
        out[np.arange(len(a)) + np.repeat(first_b[:-1], np.diff(first_a))] = table_a.digits[a, last_a]
        out[np.arange(len(b)) + np.repeat(first_a[1:], np.diff(first_b))] = table_b.digits[b, last_b]
        stops = np.r_[0, np.cumsum(n_a + n_b)].tolist()
        groups = ["".join(out[x:y].tolist())[:-1] for x, y in zip(stops, stops[1:])]

        n_links = np.diff(np.searchsorted(link_a, np.r_[0, np.cumsum(n_a)]))
        links, pairs = pd.factorize((a[link_a].astype(np.int64) << 32) | b[link_b])
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_links, "n_links": n_links, "groups": groups,
                "links": links, "pairs": pairs, "times": np.bincount(links, minlength=len(pairs))}


def align(documents: DataFrame, byte_level: str, pieces: PieceModel) -> DataFrame:
    """Per document: its id, numbers of tokens, groups and links, and the groups themselves.

    ``byte_level`` is the content of a tokenizer file.  ``groups`` reads
    ``a1,a2|b1;a3|b2,b3``: the ids of both sides, group by group.  ``links``
    numbers the linked id pairs within the document's ``chunk``.  The chunk's
    first document carries its ``pairs`` (first id times 2^32 plus second) and
    how often each occurs there (``times``).
    """
    shared = documents.sparkSession.sparkContext.broadcast(Aligner(byte_level, pieces))
    columns = ["n_a", "n_b", "n_groups", "n_links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, texts in slices(batch.column("text"), CHUNK_BYTES):
                found = shared.value.align([t or "" for t in texts.to_pylist()])
                n, chunk = len(texts), chunk + 1
                own = pa.array(np.r_[0, np.cumsum(found["n_links"])], pa.int32())
                once = pa.array([0, *[len(found["pairs"])] * n], pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(start, n),
                    *[pa.array(found[c], pa.int64()) for c in columns],
                    pa.array(found["groups"], pa.string()), pa.array([chunk] * n, pa.int64()),
                    pa.ListArray.from_arrays(own, pa.array(found["links"], pa.int32())),
                    *[pa.ListArray.from_arrays(once, pa.array(found[c], pa.int64()))
                      for c in ("pairs", "times")]],
                    ["doc_id", *columns, "groups", "chunk", "links", "pairs", "times"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"{COUNTS}, groups string, chunk long, links array<int>, pairs array<long>, "
             "times array<long>")


def _add_counts(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum what the corpus knows of a chunk's pairs over the links of each document."""
    slot = pairs.column("slot").to_numpy()
    links = docs.column("links").combine_chunks()
    stops = np.r_[0, np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)
    out = docs.drop_columns(["links", "chunk"])
    for name, source in (("n_best", "best"), ("count_sum", "total")):
        of_slot = np.zeros(len(slot), np.int64)
        of_slot[slot] = pairs.column(source).to_numpy()
        sums = np.r_[0, np.cumsum(of_slot[links.flatten().to_numpy()])]
        out = out.append_column(name, pa.array(np.diff(sums[stops]), pa.int64()))
    return out


def agreement(documents: DataFrame, byte_level: str, pieces: PieceModel) -> DataFrame:
    """Per document: its alignment's counts and digest, and how typical its links are.

    ``count_sum`` adds up how often each link's id pair is linked in the corpus.
    ``n_best`` counts the links whose second id has no more frequent partner.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    docs = stored(align(documents, byte_level, pieces).withColumn("groups_sha256", digest)
                  .drop("groups"), "aligned")
    asked = docs.where(F.size("pairs") > 0).select("chunk", F.posexplode(F.arrays_zip(
        "pairs", "times"))).select("chunk", F.col("pos").alias("slot"), F.col("col.pairs").alias("pair"),
                                   F.col("col.times").alias("times"))
    totals = stored(asked.groupBy("pair").agg(F.sum("times").alias("total")), "pair-counts")
    second = F.col("pair").bitwiseAND(F.lit(2**32 - 1)).alias("second")
    highest = totals.groupBy(second).agg(F.max("total").alias("highest"))
    rated = stored(totals.withColumn("second", second).join(highest, "second").select(
        "pair", "total", (F.col("total") == F.col("highest")).cast("long").alias("best")), "pairs")
    answers = asked.join(rated, "pair").select(F.col("chunk").alias("of"), "slot", "total", "best")
    return docs.drop("pairs", "times").groupBy("chunk").cogroup(
        answers.groupBy("of")).applyInArrow(
        _add_counts, f"{COUNTS}, groups_sha256 string, n_best long, count_sum long").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
