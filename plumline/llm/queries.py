"""Corpus jobs over a folder of tables: each function takes ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumline.llm import (alignment, fingerprints, language_model, line_chunks, main_text, mixing,
                          near_copies, pieces, quality_model, repeats, rules, simhash, whitening)
from plumline.llm.common import read_table

TOKENIZER = "piece_bpe_32k.model"
BYTE_LEVEL = "byte_bpe_50k.json"


def piece_model() -> pieces.PieceModel:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def byte_level_vocabulary() -> str:
    """Content of the byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return pieces.token_digests(read_table(spark, root, "documents"), piece_model())


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and verdict by the quality rules."""
    return rules.judged(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    return mixing.mixed(read_table(spark, root, "documents"))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, compared."""
    return fingerprints.compared_with_edits(read_table(spark, root, "documents"))


def passages_once(spark: SparkSession, root: str) -> DataFrame:
    """Every document less the passages that an earlier document holds."""
    return repeats.without_repeats(read_table(spark, root, "documents"))


def line_chunks_once(spark: SparkSession, root: str) -> DataFrame:
    """Every document less the runs of lines that an earlier document holds."""
    return line_chunks.without_repeated_lines(read_table(spark, root, "documents"))


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return near_copies.classes(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract(read_table(spark, root, "pages"))


def in_fold(folds: int, fold: int) -> Column:
    """Whether the checksum of the id puts a document into one of several folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality; a quarter of the ids is held out."""
    scores = quality_model.scored(read_table(spark, root, "documents"),
                                  read_table(spark, root, "labels"), in_fold(4, 2))
    return scores.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every text; a fifth of the ids is held out of the counts."""
    return language_model.scored(read_table(spark, root, "documents"), in_fold(5, 1))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens in two vocabularies, aligned, and how typical the matches are."""
    return alignment.agreement(read_table(spark, root, "documents"), byte_level_vocabulary(),
                               piece_model())


def fingerprint_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and its component of near duplicates."""
    return simhash.near_components(read_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding in whitened coordinates, one row per component."""
    return whitening.component_rows(read_table(spark, root, "embeddings"))
