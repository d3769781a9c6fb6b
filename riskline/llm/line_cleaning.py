"""Clean documents line by line, then reject those that lose too much.

A page that is mostly good often carries a few bad lines: menus, licence
notices, lines of symbols. Rules therefore judge lines first. Lines that break
one go, and a document is rejected only if too much of its text went with
them, or if the text as a whole is too short or repeats itself.

Everything is a SQL expression over one row: no shuffle and no Python worker.
Words and lines are bound once as lambda variables, so that no expression
splits a text again. Repeated word windows are found by sorting their hashes
inside the row, so a long text costs n log n.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.rows import fresh_name
from riskline.session import table_path

SPACE = r"[\x20\x09-\x0D]+"
SOLID = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
# Largest share of words inside repeated three-word windows, in percent.
MAX_REPEATED = 50
# Largest share of a document's characters that its failing lines may hold.
MAX_LOST = 0.5

# A line of prose ends a sentence; quotes, brackets and spaces may follow.
SENTENCE_END = r"[.!?…。！？:;][\"'”’»)\]\s]*$"
PUNCTUATION = r"[^\p{L}\p{M}\p{N}\s]"
# Largest share of punctuation among a line's characters.
MAX_PUNCTUATION = 0.2
# Marks between the entries of a menu or a breadcrumb trail.
MENU_MARKS = r"[|»›•·>]"
MAX_MENU_MARKS = 1
# Phrases of notices that pages repeat whatever their subject.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|(released|licensed) under|terms of (use|service)|privacy policy|cookie policy|"
    r"(use|uses|accept) cookies|enable javascript|lorem ipsum|click here|subscribe to our|powered by)\b"
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``body`` on ``value``, computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur more than once, the first one included."""

    def count(windows: Column) -> Column:
        same = lambda x, i: (x["h"] == F.get(windows, i - 1)["h"]) | (x["h"] == F.get(windows, i + 1)["h"])
        covered = F.transform(F.filter(windows, same), lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))
        return F.size(F.array_distinct(F.flatten(covered)))

    window = lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("at"))
    windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))
    return F.when(F.size(words) > 3, _let(windows, count)).otherwise(0)


def broken_rule(line: Column) -> Column:
    """Name of the first rule that a line breaks, else null."""
    marks = F.regexp_count(line, F.lit(PUNCTUATION))
    return (
        F.when(line.rlike(BOILERPLATE), "boilerplate")
        .when(F.regexp_count(line, F.lit(MENU_MARKS)) > MAX_MENU_MARKS, "navigation")
        .when(~line.rlike(SENTENCE_END) | (marks > MAX_PUNCTUATION * F.char_length(line)), "punctuation")
    )


def _text_measures(text: Column) -> Column:
    whole = lambda words: F.struct(
        F.size(words).alias("n_words"),
        F.aggregate(words, F.lit(0).cast("long"), lambda sum_, word: sum_ + F.char_length(word)).alias("word_chars"),
        repeated_words(words).alias("n_repeat_words"),
    )
    return _let(words_of(text), whole)


def _line_measures(text: Column) -> Column:
    length = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda sum_, x: sum_ + F.char_length(x["line"]))

    def verdicts(judged: Column) -> Column:
        passed = F.filter(judged, lambda x: x["rule"].isNull())
        broke = lambda rule: F.size(F.filter(judged, lambda x: x["rule"] == rule))
        return F.struct(
            (F.size(judged) - F.size(F.array_distinct(F.transform(judged, lambda x: x["line"])))).alias("n_dup_lines"),
            *(broke(rule).alias(f"n_{rule}_lines") for rule in ("punctuation", "navigation", "boilerplate")),
            F.array_join(F.transform(passed, lambda x: x["line"]), "\n").alias("clean_text"),
            F.coalesce(1 - F.try_divide(length(passed), length(judged)), F.lit(0.0)).alias("lost_share"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(SOLID))
    return _let(F.transform(lines, lambda line: F.struct(line.alias("line"), broken_rule(line).alias("rule"))), verdicts)


def _base_failed(whole: str) -> Column:
    """Whether a text, measured in column ``whole``, is too short or repeats itself too much."""
    n_words = F.col(f"{whole}.n_words")
    return (n_words < MIN_WORDS) | (100 * F.col(f"{whole}.n_repeat_words").cast("long") > MAX_REPEATED * n_words)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Judge every document by its lines and its text as a whole.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines equal to an
    earlier one), n_repeat_words, base_failed (too few words, or too many of them
    repeated), kept, the number of lines that broke each rule, lost_share and clean_text
    (the lines that stayed).

    Lines without a word are not judged and vanish from clean_text. A null text
    counts as empty and is rejected, as is every text under ``MIN_WORDS`` words.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        "doc_id",
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _text_measures(text).alias("whole"),
        _line_measures(text).alias("lines"),
    )
    failed = _base_failed("whole")
    long = lambda name: F.col(name).cast("long").alias(name.split(".")[1])
    return judged.select(
        "doc_id",
        long("whole.n_words"),
        long("whole.word_chars"),
        "n_symbols",
        long("lines.n_dup_lines"),
        long("whole.n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (F.col("lines.lost_share") <= MAX_LOST)).alias("kept"),
        long("lines.n_punctuation_lines"),
        long("lines.n_navigation_lines"),
        long("lines.n_boilerplate_lines"),
        "lines.lost_share",
        "lines.clean_text",
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns of ``docs`` and only the good lines in ``text``."""
    whole, lines = fresh_name(docs, "whole"), fresh_name(docs, "lines")
    text = F.coalesce("text", F.lit(""))
    judged = docs.withColumns({whole: _text_measures(text), lines: _line_measures(text)})
    kept = judged.filter(~_base_failed(whole) & (F.col(f"{lines}.lost_share") <= MAX_LOST))
    return kept.withColumn("text", F.col(f"{lines}.clean_text")).select(*docs.columns)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line and text measures of all stored documents, and which of them stay."""
    return judge_documents(spark.read.parquet(table_path(tables_dir, "documents"))).drop("clean_text")
