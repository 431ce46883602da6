"""Line-first cleaning of web text, in Spark SQL expressions only.

Every line is judged by itself: lines that are mostly punctuation, menus
of links, shouted, or made of known boilerplate are removed.  A document
that loses too much of its text that way is rejected, and so is one that is
very short or repeats itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitkit.llm.shared import WHITE_SPACE, read_documents, words_of

#: Shortest document, in words.
LEAST_WORDS = 50
#: Largest part of the words, in percent, that may lie in repeated three-word runs.
MOST_REPEATED_PERCENT = 50
#: Largest part of the text, in percent, that line rules may remove.
MOST_LOST_PERCENT = 40
#: Largest part of a line's characters, in percent, that may be punctuation or symbols.
MOST_PUNCTUATION_PERCENT = 20
#: Separators that make a line a menu, and the words there may be for each of them.
MENU_SEPARATORS = r"[|»›•>]"
LEAST_SEPARATORS = 3
WORDS_PER_SEPARATOR = 4
#: Phrases of page furniture; a short line with one of them is no text of the document.
BOILERPLATE = (
    r"(?i)all rights reserved|copyright ©|terms of (use|service)|privacy policy|cookie (policy|settings)|"
    r"(accept|use) (all )?cookies|enable javascript|sign up for our|subscribe to our|share this (page|article|post)|"
    r"click here to|skip to (main )?content|back to top|powered by"
)
BOILERPLATE_WORDS = 25
#: Largest part of a line's characters, in percent, that may be capitals, from this many words on.
MOST_CAPITALS_PERCENT = 60
SHOUTED_WORDS = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside three-word runs that occur at least twice in the array.

    Runs are sorted by hash with their place in the low bits, so equal runs
    become neighbours; neighbours are then compared word by word.
    """
    last_run = F.size(words) - 3

    def covered(keys: Column, places: Column) -> Column:
        def place(j: Column) -> Column:
            return keys[j].bitwiseAND(places).cast("int")

        def equal(j: Column, k: Column) -> Column:
            return (
                (keys[j].bitwiseOR(places) == keys[k].bitwiseOR(places))
                & (words[place(j)] == words[place(k)])
                & (words[place(j) + 1] == words[place(k) + 1])
                & (words[place(j) + 2] == words[place(k) + 2])
            )

        repeated = F.filter(
            F.sequence(F.lit(0), last_run),
            lambda j: F.when(j > 0, equal(j, j - 1)).otherwise(False) | F.when(j < last_run, equal(j, j + 1)).otherwise(False),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda j: F.array(place(j), place(j) + 1, place(j) + 2)))))

    def keys_with(places: Column) -> Column:
        def key(i: Column) -> Column:
            return F.xxhash64(words[i], words[i + 1], words[i + 2]).bitwiseAND(F.bitwise_not(places)).bitwiseOR(i.cast("long"))

        return F.sort_array(F.transform(F.sequence(F.lit(0), last_run), key))

    #: As many low bits set as the number of words needs.
    places = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(words)))) - 1
    return F.when(last_run < 1, 0).otherwise(let(places, lambda p: let(keys_with(p), lambda keys: covered(keys, p)))).cast("long")


def visible(text: Column) -> Column:
    """Characters that are no ASCII white space."""
    return F.length(F.translate(text, WHITE_SPACE, ""))


def line_passes(line: Column) -> Column:
    """The line rules: punctuation, menus, shouting and boilerplate.  Blank lines pass."""

    def judge(shown: Column) -> Column:
        separators = F.regexp_count(line, F.lit(MENU_SEPARATORS))
        n_words = F.size(F.split(line, r"[\x20\x09-\x0D]+"))
        punctuation = shown - F.length(F.regexp_replace(line, r"[\p{Punct}\s]", ""))
        capitals = F.length(line) - F.length(F.regexp_replace(line, r"\p{Lu}", ""))
        return (
            (100 * punctuation <= MOST_PUNCTUATION_PERCENT * shown)
            & ~((separators >= LEAST_SEPARATORS) & (n_words <= WORDS_PER_SEPARATOR * separators))
            & ~((n_words >= SHOUTED_WORDS) & (100 * capitals > MOST_CAPITALS_PERCENT * shown))
            & ~((n_words <= BOILERPLATE_WORDS) & line.rlike(BOILERPLATE))
        )

    return let(visible(line), lambda shown: (shown == 0) | judge(shown))


def text_report(text: Column) -> Column:
    """struct with the counts, the verdicts and the cleaned text of one document.

    A null text counts as empty.  Empty and very short texts fail the base
    rules; a text without any failing line is returned unchanged.
    """

    def report(words: Column, lines: Column, passing: Column) -> Column:
        filled = F.filter(lines, lambda line: visible(line) > 0)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            F.regexp_count(F.array_join(lines, " "), F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            visible(F.array_join(passing, "")).cast("long").alias("kept_chars"),
            (F.size(lines) - F.size(passing)).cast("long").alias("n_removed_lines"),
            F.array_join(passing, "\n").alias("clean_text"),
        )

    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return let(words_of(text), lambda words: let(lines, lambda x: let(F.filter(x, line_passes), lambda passing: report(words, x, passing))))


def base_failed(report: Column) -> Column:
    """True for documents that are too short or repeat themselves too much."""
    return (report["n_words"] < LEAST_WORDS) | (100 * report["n_repeat_words"] > MOST_REPEATED_PERCENT * report["n_words"])


def keeps(report: Column) -> Column:
    """True for documents that pass the base rules and lose little text to the line rules."""
    return ~base_failed(report) & (100 * report["kept_chars"] >= (100 - MOST_LOST_PERCENT) * report["word_chars"])


def judge_documents(documents: DataFrame) -> DataFrame:
    """``documents`` as a struct column ``document``, with its report and the columns ``base_failed`` and ``kept``."""
    found = documents.select(F.struct("*").alias("document"), text_report(F.col("text")).alias("report"))
    return found.withColumn("base_failed", base_failed(F.col("report"))).withColumn("kept", keeps(F.col("report")))


def clean_documents(documents: DataFrame) -> DataFrame:
    """The documents that are kept, as ``document``, with their report.

    A document is judged inside a generator, which yields one row or none:
    a filter above the report would be pushed below it and compute it again.
    """
    judged = F.struct(F.struct("*").alias("document"), text_report(F.col("text")).alias("report"))
    return documents.select(F.inline(F.filter(F.array(judged), lambda row: keeps(row["report"]))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = judge_documents(read_documents(spark, data_dir).select("doc_id", "text"))
    return judged.select("document.doc_id", *[f"report.{c}" for c in counts], "base_failed", "kept", "report.n_removed_lines", "report.kept_chars")
