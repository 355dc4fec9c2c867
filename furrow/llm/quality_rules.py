"""Quality rules applied as a short-circuit cascade.

Each rule rejects a document on one statistic of its whole text.  Their cost and the share they reject are
measured on a sample, and the rules run in the order of rejections per second, so most bad documents never
reach the expensive ones.  The order changes the work, never the verdict: a document is kept if no rule
rejects it.

Defined cases: a null or empty text has no words and is rejected; repeated rows get the same verdict each; an
empty table gives an empty result; other columns are passed through whatever their names.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm import signals as s
from furrow.llm.tables import read_table, settled, spare_name

MIN_WORDS = 20
SAMPLE_ROWS = 400


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a boolean column over the columns of ``signals.with_words`` and ``with_repeats``."""

    name: str
    rejects: Column


@dataclass(frozen=True)
class Measured:
    rule: Rule
    seconds: float
    rejected: float

    @property
    def rejections_per_second(self) -> float:
        return self.rejected / max(self.seconds, 1e-6)


def base_rules() -> list[Rule]:
    return [
        Rule("few_words", s.word_count() < MIN_WORDS),
        Rule("repeated_passages", 100 * s.repeated_words() > 30 * s.word_count()),
    ]


def style_rules() -> list[Rule]:
    """Markup debris, menus, shouting and stuttering; ordinary prose stays far below each limit."""
    return [
        Rule("symbols", 100 * s.symbol_count() > 8 * s.word_chars()),
        Rule("capitals", 100 * s.capital_letters() > 50 * s.word_chars()),
        Rule("shouting", 100 * s.shouts() > 30 * s.word_count()),
        Rule("repeated_lines", 100 * s.repeated_lines() > 50 * F.size("lines_")),
        Rule("stutter", 100 * s.stuttered_words() > 40 * s.word_count()),
    ]


def measure_rules(prepared: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Measured]:
    """Time each rule on the first ``sample_rows`` rows and count what it rejects there.

    Spark reads only as many partitions as the sample needs.  Each rule runs twice and the second run counts,
    when its code is compiled.
    """

    def run(column: Column) -> tuple[float, list]:
        picked = prepared.select(column.alias("rejected")).limit(sample_rows)
        picked.collect()
        began = time.perf_counter()
        rows = picked.collect()
        return time.perf_counter() - began, rows

    reading, _ = run(F.length("text_") < 0)
    found = []
    for rule in rules:
        seconds, rows = run(rule.rejects)
        found.append(Measured(rule, max(seconds - reading, 1e-4), sum(bool(r[0]) for r in rows) / max(len(rows), 1)))
    return found


def in_order(measured: list[Measured]) -> list[Rule]:
    """Most rejections per second first; rules that reject nothing in the sample by cost."""
    return [m.rule for m in sorted(measured, key=lambda m: (-m.rejections_per_second, m.seconds))]


def first_rejection(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects the row, null if none does; later rules aren't evaluated then."""
    cascade = F
    for rule in rules:
        cascade = cascade.when(rule.rejects, F.lit(rule.name))
    return cascade.otherwise(F.lit(None).cast("string"))


def quality_filter(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that no rule rejects, with the columns they came with."""
    held = spare_name(docs, "row_")
    prepared = s.with_repeats(s.with_words(docs.select(F.struct("*").alias(held), text), text, [held]))
    rules = in_order(measure_rules(prepared, [*base_rules(), *style_rules()], sample_rows))
    judged = prepared.select(held, settled(first_rejection(rules).isNull()).alias("kept_"))
    return judged.where("kept_").select(f"{held}.*")


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics and verdict for every document.

    ``base_failed``: fewer than 20 words, or over 30 % of the words lie in repeated 8-word passages.
    ``kept``: neither that nor any style rule applies.
    """
    prepared = s.with_repeats(s.with_words(docs, text, [key]))
    rules = in_order(measure_rules(prepared, style_rules()))
    counted = prepared.select(
        key,
        s.word_count().alias("n_words"),
        s.word_chars().alias("word_chars"),
        s.symbol_count().alias("n_symbols"),
        s.repeated_lines().alias("n_dup_lines"),
        s.repeated_words().alias("n_repeat_words"),
        "text_",
        "words_",
        "lines_",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = counted.withColumn("base_failed", failed)
    rejected = F.when(F.col("base_failed"), F.lit("base")).otherwise(first_rejection(rules))
    return judged.withColumn("kept", rejected.isNull()).drop("text_", "words_", "lines_")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdicts of the documents table."""
    return quality_report(read_table(spark, folder, "documents"))
