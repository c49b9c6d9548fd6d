"""Near-duplicate documents: pairs of word shingle sets with a high Jaccard similarity.

Texts with equal shingle sets are one node from the start, so exact copies are
never paired.  Nodes that share a band of MinHash values fall into the same
neighbourhood.  Inside a neighbourhood, every two nodes' MinHash values are
compared a few at a time, and a pair is dropped once the posterior probability
that its similarity reaches the threshold falls below a tolerance.  What is
left is verified on the shingles themselves.  Large neighbourhoods are split
into blocks, and each task compares two blocks.

Only counts and one link per node leave a task, never all pairs.  NULL, empty
and blank texts have no shingles and are alone in their class.  A text shorter
than a shingle only equals texts of the same words.  Repeated rows and ids are
documents of their own; documents without an id take part, and a class of
nothing else has a NULL id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumline.llm.common import document_key, repeated, stored
from plumline.llm.components import components
from plumline.llm.words import mix, shingle_hashes, slices, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A pair at the threshold shares no band with probability 5e-6.
BANDS, ROWS = 40, 6
# MinHash values compared at a time, and the posterior below which a pair is dropped.
STEP, TOLERANCE = 24, 1e-7
# Nodes in a block; a task holds two blocks at a time.
BLOCK = 1000
KEY = ["id", "hash", "doc_id"]
SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1, 1)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """BANDS * ROWS MinHash values of a set of 32-bit shingle hashes."""
    found = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for k in range(0, len(shingles), 2048):
        part = shingles[None, k:k + 2048]
        found = np.minimum(found, ((SEEDS[0] | np.uint32(1)) * part + SEEDS[1]).min(1))
    return found


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = mix(np.arange(7, 7 + BANDS * ROWS, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)
    for batch in batches:
        for start, texts in slices(batch.column("text")):
            hashes, counts = shingle_hashes(*word_hashes(texts), SHINGLE_WORDS)
            nodes, keys, sets = [], [], []
            for own in np.split(hashes, np.cumsum(counts)[:-1]):
                own = np.unique(own)
                if not len(own):
                    nodes.append(None)
                    keys.append([])
                    sets.append([])
                    continue
                nodes.append(int(mix(mix(own).sum(keepdims=True) + np.uint64(len(own)))
                                 .view(np.int64)[0]))
                low = np.unique((own >> np.uint64(32)).astype(np.uint32))
                bands = min_hashes(low).reshape(BANDS, ROWS) * weights
                keys.append(mix(bands.sum(1)).view(np.int64))
                sets.append(low.view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c).slice(start, len(texts)) for c in KEY], pa.array(nodes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sets, pa.list_(pa.int32()))],
                [*KEY, "node", "bands", "shingles"])


def fewest_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """After each step, the fewest equal MinHash values that keep a pair in play.

    With a uniform prior, the similarity after m of n values agree follows a
    Beta(m + 1, n - m + 1) distribution.
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(x) + (n - m) * np.log1p(-x)
            density = np.exp(log - log.max())
            if density[x >= threshold].sum() >= tolerance * density.sum():
                out.append(m)
                break
    return out


def _links(rows: pd.DataFrame, two_blocks: bool, threshold: float,
           fewest: list[int]) -> pd.DataFrame:
    """Per node, the weight of its links in this block pair and the smallest node it leads to."""
    rows = rows.drop_duplicates("node")
    node, copies, block = (rows[c].to_numpy() for c in ("node", "copies", "block"))
    sets = [np.sort(np.asarray(s, np.int32)) for s in rows["shingles"]]
    size = np.array([len(s) for s in sets])
    values = np.stack([min_hashes(s.view(np.uint32)) for s in sets])
    links, root = np.zeros(len(node), np.int64), np.arange(len(node))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i in range(len(node) - 1):
        left = np.arange(i + 1, len(node))
        if two_blocks:
            left = left[block[left] != block[i]]
        # Sets of too unequal size cannot reach the threshold.
        left = left[np.minimum(size[left], size[i]) >= threshold * np.maximum(size[left], size[i])]
        equal = np.zeros(len(left), np.int64)
        for k, fewest_now in enumerate(fewest):
            if not len(left):
                break
            part = slice(k * STEP, (k + 1) * STEP)
            equal += (values[left, part] == values[i, part]).sum(1)
            left, equal = left[equal >= fewest_now], equal[equal >= fewest_now]
        if not len(left):
            continue
        shared = np.add.reduceat(np.isin(np.concatenate([sets[j] for j in left]), sets[i],
                                         assume_unique=False).astype(np.int64),
                                 np.r_[0, np.cumsum(size[left])[:-1]])
        near = left[shared >= threshold * (size[left] + size[i] - shared)]
        links[i] += copies[near].sum()
        links[near] += copies[i]
        for j in near:
            a, b = top(i), top(int(j))
            root[max(a, b)] = min(a, b)
    leads = node[[top(i) for i in range(len(node))]]
    return pd.DataFrame({"node": node, "leads": leads, "links": links})


def classes(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every document with the id of its class and its number of near copies.

    A class holds all documents that links connect, and is named after its
    smallest document id.  Links count all documents of a similarity of at
    least ``threshold``, copies included.
    """
    return _classified(documents, threshold).select("doc_id", "class_id", "n_links")


def one_of_each(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of each class, the one with the smallest id."""
    found = stored(_classified(documents, threshold), "classes")
    first = found.where(F.col("root").isNull() | F.col("doc_id").eqNullSafe(F.col("class_id")))
    alone = first.where("root is null").select("id", "hash").distinct()
    heads = first.where("root is not null").groupBy("root").agg(
        F.min(F.struct("id", "hash")).alias("head")).select("head.*")
    return repeated(documents, heads.union(alone).withColumn("times", F.lit(1)))


def block_pairs(around: DataFrame) -> DataFrame:
    """Each node of the neighbourhoods (node, root) once for every two blocks to compare.

    ``pack`` names the rows that one task holds at a time: two blocks of a large
    neighbourhood, or several whole neighbourhoods of one block.
    """
    n_blocks = around.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("k"))
    packs = max(1, -(-around.count() // BLOCK))
    members = around.join(n_blocks, "root").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("k")).cast("int"))
    pairs = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("k") - 1))).select(
        "node", "root", "k", "block", F.least("block", "other").alias("one"),
        F.greatest("block", "other").alias("two"))
    alone = F.struct("root", "one", "two")
    shared = F.struct(F.pmod(F.xxhash64("root"), F.lit(packs)).alias("root"),
                      F.lit(-1).alias("one"), F.lit(-1).alias("two"))
    return pairs.withColumn("pack", F.when(F.col("k") > 1, alone).otherwise(shared)).drop("k")


def _classified(documents: DataFrame, threshold: float) -> DataFrame:
    """Key, id, class root, class id and number of links of every document."""
    sketches = stored(documents.select(
        *document_key(), F.col("doc_id").cast("long"), "text").mapInArrow(
        _sketches, "id long, hash long, doc_id long, node long, bands array<long>, "
                   "shingles array<int>"), "sketches")
    nodes = stored(sketches.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")), "shingle-sets")

    bands = sketches.where("node is not null").select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last")
                                       ).where("b != last").select("band", "b")
    around = stored(components(bands.join(shared, "band").select(F.col("node").alias("a"), "b")),
                    "neighbourhoods")

    pairs = block_pairs(around).join(nodes, "node")
    fewest = fewest_matches(threshold)

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([_links(own, one != two, threshold, fewest) for (_, one, two), own
                          in rows.groupby(["root", "one", "two"], sort=False)])

    holders = sketches.select(F.col("node").alias("of"), "doc_id", "shingles")
    found = stored(
        holders.join(pairs, (F.col("of") == F.col("node")) & F.col("doc_id").eqNullSafe(
            F.col("first"))).select(
            "node", "copies", "block", "root", "one", "two", "shingles", "pack")
        .groupBy("pack").applyInPandas(verify, "node long, leads long, links long"), "links")

    linked = components(found.select(F.col("node").alias("a"), F.col("leads").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    rooted = nodes.join(linked, "node", "left").join(links, "node", "left").select(
        "node", "first", F.coalesce("root", "node").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    named = rooted.groupBy("root").agg(F.min("first").alias("class_id"))
    return sketches.select(*KEY, "node").join(
        rooted.join(named, "root").select("node", "root", "class_id", "n_links"), "node", "left"
    ).select(
        *KEY, "root", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
        .alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
