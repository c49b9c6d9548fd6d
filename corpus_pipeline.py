"""Turn raw documents into a deduplicated, mixed and tokenised training corpus.

Each stage takes (spark, docs, root) and returns the rows that the next stage
works on.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumline.llm import line_chunks, mixing, near_copies, pieces, queries, rules
from plumline.llm.common import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return rules.accepted(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut runs of lines that an earlier document holds."""
    return line_chunks.without_repeated_lines(docs).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts to token ids."""
    return pieces.encode_texts(docs, queries.piece_model()).withColumn(
        "n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-copy dedup", near_dedup),
    ("source mix", source_mix),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each on the stored result of the one before."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
