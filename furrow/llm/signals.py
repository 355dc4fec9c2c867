"""Text statistics as Spark columns, for quality rules and the quality classifier.

Words are runs of characters other than blanks, tabs and line breaks (U+0009 to U+000D, U+0020).  A null text
counts as an empty one.  Every statistic is computed over the whole text inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.tables import text_or_empty

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


def words(text: Column) -> Column:
    return F.filter(F.split(text, WORD_GAP), lambda w: w != "")


def joined_spans(hashes: str, apart: int) -> Column:
    """Hashes of spans twice as long: each one combined with the one ``apart`` places on."""
    count = F.greatest(F.size(hashes) - apart, F.lit(0))
    first, second = F.slice(hashes, F.lit(1), count), F.slice(hashes, F.lit(1 + apart), count)
    return F.zip_with(first, second, lambda a, b: F.xxhash64(a, b))


def _repeated_pairs(hashes: Column) -> Column:
    """(hash, position) of all windows in hash order, only where some window occurs twice."""
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )


def _covered_words(pairs: Column) -> Column:
    """Words lying in at least one repeated window."""
    following = F.slice(pairs, F.lit(2), F.size(pairs))
    hits = F.zip_with(
        pairs,
        following,
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
    )
    places = F.array_sort(F.array_distinct(F.flatten(hits)))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(
        places,
        start,
        lambda acc, p: F.struct(p.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )


def with_words(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, the text (null as empty), its words and its non-blank lines."""
    body = docs.select(*keep, text_or_empty(text).alias("text_"))
    return body.select(
        *keep,
        "text_",
        words(F.col("text_")).alias("words_"),
        F.filter(F.split("text_", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines_"),
    )


def with_repeats(df: DataFrame) -> DataFrame:
    """Add ``pairs_``, the repeated windows of ``words_``.

    The steps are columns of their own, used more than once, so that Spark computes each of them once a row.
    """
    hashed = df.withColumn("hashes_", F.transform("words_", lambda w: F.xxhash64(w)))
    for apart in (1, 2, 4):  # spans of 2, 4 and then WINDOW words
        hashed = hashed.withColumn("hashes_", joined_spans("hashes_", apart))
    return hashed.withColumn("pairs_", _repeated_pairs(F.col("hashes_"))).drop("hashes_")


def share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def word_count() -> Column:
    return F.size("words_").cast("long")


def word_chars() -> Column:
    return F.length(F.array_join("words_", "")).cast("long")


def symbol_count() -> Column:
    return F.regexp_count("text_", F.lit(SYMBOLS)).cast("long")


def repeated_lines() -> Column:
    return (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("long")


def repeated_words() -> Column:
    return F.coalesce(_covered_words(F.col("pairs_")), F.lit(0)).cast("long")


def stuttered_words() -> Column:
    """Words equal to the word right before them."""
    following = F.slice("words_", F.lit(2), F.greatest(F.size("words_"), F.lit(1)))
    same = F.zip_with("words_", following, lambda a, b: a == b)
    return F.size(F.filter(same, lambda x: F.coalesce(x, F.lit(False)))).cast("long")


def capital_letters() -> Column:
    return F.regexp_count("text_", F.lit("[A-Z]")).cast("long")


def shouts() -> Column:
    return F.regexp_count("text_", F.lit("!!")).cast("long")
