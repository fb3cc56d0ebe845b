"""Quality rules that clean texts line by line before they judge them.

Everything is made of built-in Spark expressions. Lines that look like menus,
boilerplate, shouting or symbol noise are dropped; a text that loses too much
that way is rejected, and so is one that fails the rules for whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.session import read_table

SYMBOLS = "#*$%&|<>"
#: Characters that set the entries of a menu apart, besides symbols; a slash does so between spaces.
SEPARATORS = "·•∙›‹→"
WHITE_SPACE = "\t\n\x0b\x0c\r "
#: A menu can have its entries on lines of their own: the most words of such a line, and the least lines.
ENTRY_WORDS = 4
ENTRY_LINES = 4
#: Words of links in menus. Two entries and one in four must have one; other short lines may be verse, code or a list.
LINKS = (
    r"(?i)\b(?:home|menu|shop|cart|checkout|log ?(?:in|out)|sign ?(?:in|up)|register|account|contact|about|search|help|faq|news|blog|products|services|support|careers|sitemap|archive|next|previous"
    r"|startseite|kontakt|anmelden|suche|warenkorb|impressum|accueil|connexion|panier|recherche|inicio|contacto|buscar|carrito)\b"
)
LEAST_LINKS = 2
#: Marks at the end of a line of prose, and what may follow them.
CLOSING = ".!?…:;,"
AFTER_CLOSING = "\"'”’»)]"
#: Phrases of notices, in lower case; a line of few words that has one goes.
BOILERPLATE = "all rights reserved|cookie policy|privacy policy|terms of (use|service)|enable javascript|subscribe to our|sign up for|lorem ipsum"
BOILERPLATE_WORDS = 20
#: Least words of a text, and the most of its words in 100 that may repeat.
LEAST_WORDS = 50
MOST_REPEATED = 50
#: Most characters in 100 that a text may lose with its lines.
MOST_LOST = 50


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(_without(text, characters))


def line_fails(line: Column) -> Column:
    """Whether a line is a menu, noise or boilerplate instead of prose.

    A menu has a bar or another separator for every fourth word; noise has
    symbols or doubled exclamation marks at every fourth word; boilerplate is a
    short line with a stock phrase.
    """
    words = _count(F.trim(line), " ") + 1
    shouts = (F.length(line) - F.length(F.replace(line, F.lit("!!"), F.lit("")))) / 2
    notice = (words <= BOILERPLATE_WORDS) & F.lower(line).rlike(BOILERPLATE)
    marks = _count(F.replace(line, F.lit(" / "), F.lit(" | ")), SYMBOLS + SEPARATORS)
    return (4 * marks >= words) & (marks >= 2) | (4 * shouts >= words) & (shouts >= 2) | notice


def menu_entries(lines: Column) -> Column:
    """For every line ``e`` if it is an entry of a menu with one entry on each line, else another letter.

    Entries are short lines without closing punctuation that follow each other,
    some of them with usual words of links; empty lines may stand between them.
    """

    def kind(line: Column) -> Column:
        short = _count(F.trim(line), " ") < ENTRY_WORDS
        last = F.substring(F.rtrim(line, F.lit(WHITE_SPACE + AFTER_CLOSING)), -1, 1)
        return F.when(F.length(_without(line, WHITE_SPACE)) == 0, " ").when(short & ~last.isin(*CLOSING), F.when(line.rlike(LINKS), "m").otherwise("s")).otherwise("p")

    def menu(run: Column) -> Column:
        links, entries = _count(run, "m"), _count(run, "ms")
        return (entries >= ENTRY_LINES) & (links >= LEAST_LINKS) & (4 * links >= entries)

    runs = F.regexp_extract_all(F.array_join(F.transform(lines, kind), ""), F.lit("p+|[ms ]+"), F.lit(0))
    return F.split(F.array_join(F.transform(runs, lambda run: F.when(menu(run), F.translate(run, "ms", "ee")).otherwise(run)), ""), "")


def judge_lines(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Clean every text by its lines and judge it.

    Returns ``row`` (a struct of all input columns, whatever their names) and
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``clean_text``, the lines
    that pass. Lines equal to an earlier one count as repeats but stay. A null
    or empty text has no words and isn't kept; its ``clean_text`` is empty.
    """
    text = F.coalesce(F.col(f"row.`{text_column}`").cast("string"), F.lit(""))
    words = F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")
    rows = documents.select(F.struct("*").alias("row")).select("row", text.alias("text"), F.split(text, "\n").alias("lines"), words.alias("words"))
    # A window of three words is known by its hash; equal ones are neighbours once sorted.
    windows = F.expr("sort_array(transform(slice(words, 3, greatest(size(words) - 2, 0)), (third, i) -> struct(xxhash64(get(words, i), get(words, i + 1), third) AS hash, i AS at)))")
    worded = F.filter("lines", lambda line: F.length(_without(line, WHITE_SPACE)) > 0)
    counted = rows.select(
        "row",
        F.length("text").alias("length"),
        F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), WHITE_SPACE)).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        worded.alias("worded"),
        F.array_join(F.zip_with("lines", menu_entries(F.col("lines")), lambda line, kind: F.when((kind != "e") & ~line_fails(line), line)), "\n").alias("clean_text"),
        windows.alias("windows"),
    )
    repeated = F.expr("sort_array(transform(filter(windows, (w, i) -> w.hash <=> get(windows, i - 1).hash OR w.hash <=> get(windows, i + 1).hash), w -> w.at))")
    counted = counted.withColumn("repeated", repeated)
    covered = F.expr("aggregate(transform(repeated, (at, i) -> least(3, at - coalesce(get(repeated, i - 1), -3))), 0L, (sum, new) -> sum + new)")
    counts = F.struct("row", "length", "n_words", "word_chars", "n_symbols", (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"), covered.alias("n_repeat_words"), "clean_text")
    # A filter on the verdict would be moved below the counts and compute them again for every word; it can't pass a generator.
    judged = counted.select(F.inline(F.array(counts)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    kept = ~failed & (100 * F.length("clean_text") >= (100 - MOST_LOST) * F.col("length"))
    return judged.select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), kept.alias("kept"), "clean_text")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every stored document."""
    return judge_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
