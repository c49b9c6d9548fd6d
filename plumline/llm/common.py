"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumline.session import run_dir

# A word is a run of characters other than blank, tab, line feed, vertical
# tab, form feed and carriage return (Java regex syntax).
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared folder and read it back.

    This cuts the lineage: later steps read the rows from there, also after
    executors are lost.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    """The text, or empty text for NULL."""
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(text, GAP), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def document_key() -> list[Column]:
    """A key (id, hash of the text) that is never NULL.

    Several texts under one id, or without an id, have different keys.  Rows
    that repeat a document exactly share a key.
    """
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("id"),
            F.xxhash64(F.col("doc_id").isNull(), text_or_empty()).alias("hash")]


def keyed(documents: DataFrame) -> DataFrame:
    """Documents packed into column ``doc`` under their key."""
    return documents.select(*document_key(), F.struct("*").alias("doc"))


def repeated(documents: DataFrame, times: DataFrame) -> DataFrame:
    """Each document as often as ``times`` (id, hash, times) says; others go.

    Rows that repeat a document exactly count as one.
    """
    first = Window.partitionBy("id", "hash").orderBy("hash")
    return keyed(documents).repartition("id", "hash").withColumn(
        "copy", F.row_number().over(first)).where("copy = 1").join(
        times.where("times > 0"), ["id", "hash"]).select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("doc.*")
