"""Quality rules: repetition and length limits, and divergence from the language.

Each document's characters and words are counted by class.  The counts of all
documents of a language, added up, are that language's reference.  A document
is kept when it passes the base limits and its histograms lie within a
Jensen-Shannon distance of the nearest reference.  Short documents have noisy
histograms, so word shares are only judged from a minimum length on.  Texts in a
language without a reference have other function words, so theirs are not judged.

NULL and empty texts have no words and are not kept.  Documents of unknown
language are compared with every reference like all others; where no document
has a known language, only the base limits apply.  Repeated rows are judged
each by itself, so equal texts get equal verdicts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumline.llm.common import WORD, let, stored, text_or_empty, words_of

# Frequent function words of each language that has a reference.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it"],
    "de": ["der", "die", "und", "den", "von", "zu", "das", "mit", "im", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "un", "du", "une", "est"],
    "es": ["que", "el", "en", "y", "los", "se", "del", "las", "por", "con"],
}
VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words})
# Character classes counted by pattern; all other characters form the last class.
CHARACTER_CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}",
                     "symbol": r"[#*$%&|<>]", "stop": r"[.,;:!?]"}


@dataclass(frozen=True)
class Limits:
    """Limits of the quality rules.

    Each distance limit is the one that 99.9% of documents labelled good keep.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.21
    max_word_distance: float = 0.22
    min_words_for_word_distance: int = 100


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text."""
    zero = F.lit(0).cast("long")

    def covered(windows: Column) -> Column:
        """Words under repeated windows: three each, less those the next one covers too."""
        by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(by_hash, lambda w: F.sort_array(F.transform(
            F.filter(w, lambda x, k: (x["h"] == F.get(w, k + 1)["h"])
                     | (x["h"] == F.get(w, k - 1)["h"])), lambda x: x["i"])))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - at,
                                                                      F.lit(3)))),
            zero, lambda total, n: total + n))

    # The last two windows lack words, and so equal no other.
    windows = let(words, lambda ws: F.transform(
        ws, lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2))))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), zero)
               .otherwise(covered(w)))


def text_counts(documents: DataFrame, *keep: str) -> DataFrame:
    """Counts that the rules judge, one row per document, beside the columns ``keep``."""
    text = F.col("text")
    per_class = [F.regexp_count(text, F.lit(p)).cast("long") for p in CHARACTER_CLASSES.values()]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    df = documents.select(*keep, text_or_empty().alias("text")).select(
        *keep, F.length(text).cast("long").alias("n_chars"),
        words_of(text).alias("words"),
        F.array(*per_class).alias("classes"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"))
    short = F.filter("words", lambda w: F.length(w) <= max(map(len, VOCABULARY)))
    common = F.filter(F.transform(short, F.lower), lambda w: w.isin(VOCABULARY))
    return df.select(
        *keep, F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("classes")[list(CHARACTER_CLASSES).index("symbol")].alias("n_symbols"),
        "n_dup_lines", repeated_words(F.col("words")).alias("n_repeat_words"),
        _with_rest("n_chars", F.col("classes")).alias("characters"),
        let(common, lambda c: _with_rest(F.size("words").cast("long"), F.array(*[
            (F.size(c) - F.size(F.array_remove(c, w))).cast("long") for w in VOCABULARY])))
        .alias("common_words"))


def _with_rest(total: str | Column, counts: Column) -> Column:
    """Counts per class, and last what is left of ``total``."""
    total = F.col(total) if isinstance(total, str) else total
    return let(counts, lambda c: F.concat(c, F.array(
        total - F.aggregate(c, F.lit(0).cast("long"), lambda a, n: a + n))))


def nearest_divergence(counts: Column, references: list[list[float]]) -> Column:
    """Least Jensen-Shannon distance (0 to 1) of a histogram from any reference.

    NULL for an empty histogram and where there is no reference.
    """
    def part(share: Column, other: Column) -> Column:
        return F.when(share > 0, share * F.log2(2 * share / (share + other))).otherwise(0.0)

    def distance(shares: Column, reference: list[float]) -> Column:
        # A class that one side lacks adds half the other side's share.
        parts = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: F.when(
            p == 0, q).otherwise(part(p, q) + part(q, p)))
        summed = F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)
        return F.sqrt(F.greatest(summed / 2, F.lit(0.0)))

    if not references:
        return F.lit(None).cast("double")
    total = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
    # The total and the shares are computed once per histogram, not once per class.
    shares = let(total, lambda t: F.when(t > 0, F.transform(counts, lambda n: n / t)))
    return let(shares, lambda s: F.when(s.isNotNull(), F.array_min(F.array(
        *[distance(s, r) for r in references]))))


def language_references(counts: DataFrame) -> dict[str, dict[str, list[float]]]:
    """Shares of each character class and common word over all documents of a language.

    Returns one entry for each language of COMMON_WORDS that occurs.
    """
    width = {"characters": len(CHARACTER_CLASSES) + 1, "common_words": len(VOCABULARY) + 1}
    sums = counts.where(F.col("lang").isin(list(COMMON_WORDS))).groupBy("lang").agg(
        *[F.array(*[F.sum(F.col(c)[k]) for k in range(n)]).alias(c) for c, n in width.items()])
    return {r["lang"]: {c: [x / sum(r[c]) for x in r[c]] for c in width}
            for r in sums.collect() if sum(r["characters"]) and sum(r["common_words"])}


def verdicts(counts: DataFrame, references: dict[str, dict[str, list[float]]],
             limits: Limits = Limits()) -> DataFrame:
    """Add each document's base verdict, distances and final verdict to its counts.

    ``base_failed`` is true for documents that are too short or repeat too many
    words; ``kept`` is true for those that pass the distance limits as well.
    """
    def nearest(column: str) -> Column:
        return nearest_divergence(F.col(column), [r[column] for r in references.values()])

    n = F.col("n_words")
    failed = (n < limits.min_words) | (100 * F.col("n_repeat_words")
                                       > limits.max_repeat_percent * n)
    # Only a text of unknown language may be in any of those with a reference.
    comparable = F.col("lang").isNull() | F.col("lang").isin(list(references))
    near = (F.coalesce(F.col("character_distance") <= limits.max_character_distance, F.lit(True))
            & F.coalesce(~comparable | (n < limits.min_words_for_word_distance)
                         | (F.col("word_distance") <= limits.max_word_distance), F.lit(True)))
    return counts.withColumns({
        "base_failed": failed, "character_distance": nearest("characters"),
        "word_distance": nearest("common_words")}).withColumn("kept", ~failed & near)


def judged(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Every document's counts and verdicts."""
    counts = stored(text_counts(documents, "doc_id", "lang"), "text-counts")
    return verdicts(counts, language_references(counts), limits).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "character_distance", "word_distance")


def accepted(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    packed = documents.select(F.struct("*").alias("doc"), "lang", "text")
    # Stored, so that the filter below does not count each text again for each rule.
    counts = stored(text_counts(packed, "doc", "lang"), "text-counts")
    return verdicts(counts, language_references(counts), limits).where("kept").select("doc.*")
