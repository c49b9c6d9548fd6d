"""Near-duplicate documents by 64-bit SimHash fingerprints of their word shingles.

A fingerprint is cut into five segments that form a ring.  If two fingerprints
differ in at most four bits, then from some segment on, the differences summed
over one, two, ... five consecutive segments never exceed a proportional budget
of 0, 1, 2, 3 and 4 bits.  So the first segment of such a chain is equal and the
second differs in one bit at most: that makes the key by which fingerprints
meet.  Inside a bucket the longer chains are checked in turn, the last of which
is the full Hamming distance.

Equal fingerprints are one node from the start, and a bucket reports which nodes
it connects, never its pairs.  Buckets of very many nodes are split into blocks,
of which a task compares two at a time.

NULL, empty and blank texts have fingerprint zero and are linked like any other
document.  Texts of any length are read whole.  Repeated rows stay.  Documents
without an id take part; a component of nothing else has a NULL id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumline.llm.common import stored
from plumline.llm.components import components

SHINGLE_WORDS = 4
SEED = 42
DISTANCE = 4
# Lowest bit and width of each segment; the ring goes on from the last to the first.
SEGMENTS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
# Nodes of a bucket that a task compares with as many others, and bucket entries in a group.
BLOCK = 20_000
GROUP_ROWS = 200_000


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """Majority of each bit over the hashes of all shingles, as a signed 64-bit number."""
    # Splits at blank and the control characters 9 to 13, and lowers A to Z only.
    flat = b" ".join((text or "").encode().lower().split())
    if not flat:
        return 0
    blanks = np.flatnonzero(np.frombuffer(flat, np.uint8) == 32)
    starts, ends = np.r_[0, blanks + 1], np.r_[blanks, len(flat)]
    if len(starts) > size:
        starts, ends = starts[:1 - size], ends[size - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for k in range(0, len(starts), 65_536):
        part = slice(k, k + 65_536)
        hashes = np.array([digest(flat[a:b], SEED) for a, b in
                           zip(starts[part].tolist(), ends[part].tolist())], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """Id and fingerprint of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())],
                                             ["doc_id", "node"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, node long")


def chains() -> np.ndarray:
    """For each first segment, the bits that chains of one, two, ... segments cover."""
    masks = [((1 << width) - 1) << low for low, width in SEGMENTS]
    n = len(masks)
    return np.array([[sum(masks[(first + k) % n] for k in range(length))
                      for length in range(1, n + 1)] for first in range(n)], np.uint64)


def bucket_keys(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which each node meets all others it may be near to, and the node of each key.

    A key names the first segment of a chain and the values of its first two.
    Where the second values differ in one bit, the node that has the bit set
    also takes the key without it.
    """
    nodes = nodes.view(np.uint64)
    keys, owners = [], []
    for first, (low, width) in enumerate(SEGMENTS):
        next_low, next_width = SEGMENTS[(first + 1) % len(SEGMENTS)]
        head = (nodes >> np.uint64(low)) & np.uint64((1 << width) - 1)
        tail = (nodes >> np.uint64(next_low)) & np.uint64((1 << next_width) - 1)
        key = (np.uint64(first) << np.uint64(32)) | (head << np.uint64(16)) | tail
        keys.append(key)
        owners.append(nodes)
        for bit in range(next_width):
            has = (tail >> np.uint64(bit)) & np.uint64(1) == 1
            keys.append(key[has] ^ np.uint64(1 << bit))
            owners.append(nodes[has])
    return np.concatenate(keys).view(np.int64), np.concatenate(owners).view(np.int64)


def connected(nodes: np.ndarray, masks: np.ndarray) -> Iterator[np.ndarray]:
    """Groups of two or more nodes that links of one bucket connect.

    A node that is reached leaves the rest, so tight groups take few comparisons.
    """
    budgets = [length * DISTANCE // len(masks) for length in range(1, len(masks) + 1)]
    rest = nodes
    while len(rest) > 1:
        group, rest, at = [rest[0]], rest[1:], 0
        while at < len(group) and len(rest):
            near = np.arange(len(rest))
            for mask, budget in zip(masks, budgets):
                near = near[np.bitwise_count((rest[near] ^ group[at]) & mask) <= budget]
            if len(near):
                group.extend(rest[near])
                rest = np.delete(rest, near)
            at += 1
        if len(group) > 1:
            yield np.array(group)


def _bucket_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Each connected node of each bucket beside the first node of its group."""
    rows = rows.sort_values(["bucket", "one", "two"])
    keys = rows[["bucket", "one", "two"]].to_numpy()
    nodes, masks = rows["node"].to_numpy().view(np.uint64), chains()
    borders = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
    starts, ends = np.r_[0, borders], np.r_[borders, len(keys)]
    a, b = [], []
    for k in np.flatnonzero(ends - starts > 1):
        start, end = starts[k], ends[k]
        for group in connected(np.unique(nodes[start:end]), masks[keys[start, 0] >> 32]):
            a.append(group[1:])
            b.append(np.full(len(group) - 1, group[0]))
    none = np.zeros(0, np.uint64)
    return pd.DataFrame({"a": np.concatenate([none, *a]).view(np.int64),
                         "b": np.concatenate([none, *b]).view(np.int64)})


def links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``node`` within four bits of each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                list(map(pa.array, bucket_keys(batch.column("node").to_numpy()))),
                ["bucket", "node"])

    entries = nodes.select("node").mapInArrow(run, "bucket long, node long")
    large = stored(entries.groupBy("bucket").count().where(F.col("count") > BLOCK).select(
        "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "large-buckets")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = entries.join(large, "bucket", "left").withColumn("block", F.coalesce(
        block, F.lit(0))).withColumn("other", F.explode(F.sequence(
            F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))).select(
        "bucket", "node", F.least("block", "other").alias("one"),
        F.greatest("block", "other").alias("two"))
    # About 40 keys a node; a group holds many buckets, or two blocks of a large one.
    groups = nodes.count() * 40 // GROUP_ROWS + 1
    return dealt.withColumn(
        "part", F.pmod(F.xxhash64("bucket", "one", "two"), F.lit(groups))
    ).groupBy("part").applyInPandas(_bucket_links, "a long, b long")


def near_components(documents: DataFrame) -> DataFrame:
    """Every document's id, fingerprint (16 hex digits) and component.

    A component holds all documents that links of at most four differing bits
    connect, and is named after its smallest document id.
    """
    prints = stored(fingerprints(documents), "fingerprints")
    nodes = stored(prints.groupBy("node").agg(F.min("doc_id").alias("first")), "nodes")
    rooted = stored(nodes.join(components(links(nodes)), "node", "left").withColumn(
        "root", F.coalesce("root", "node")), "rooted")
    named = stored(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "named")
    places = stored(rooted.join(named, "root").select("node", "component_id"), "places")
    return prints.join(places, "node").select(
        "doc_id", F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), "component_id")
