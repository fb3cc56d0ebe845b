"""Grouping of spelling variants: words that differ by one letter, led to their usual form.

Asymmetric chunks find the pairs. A word is cut into two disjoint chunks. One
edit leaves at least one of them whole, and moves it by at most one place. The
other word therefore has that chunk as one of its positional grams. Words that
share a chunk and a gram in reach, and a character beyond it, are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.tables import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Runs of Latin letters with or without accents.
LETTERS = r"[A-Za-zÀ-ÿ]+"


def word_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for every run of letters in every text: the id and ``word``, A-Z in lower case.

    A null text has no words. Repeated rows count like others.
    """
    lower = F.translate(F.col(text_column).cast("string"), UPPER, LOWER)
    return documents.select(id_column, F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), 0)).alias("word"))


def _signatures(word: str, size: Column, shift: Column) -> Column:
    """What a word shares with its near words that are cut as words of ``size``.

    Each signature is one of the two chunks and one more character at an end of
    the rest. An edit in the rest leaves the character at one of its ends alone.
    In a word shorter by ``shift`` the second chunk starts so much earlier.
    """
    half = F.floor(size / 2).cast("int")
    at = lambda place: F.when(size >= 4, F.substring(word, place, F.lit(1))).otherwise("")
    head, tail = F.substring(word, F.lit(1), half), F.substring(word, half + 1 - shift, size)
    ends = [(head, at(half + 1)), (head, at(F.length(word))), (tail, at(F.lit(1))), (tail, at(half - shift))]
    return F.array(*[F.xxhash64(F.lit(i), size, chunk, end) for i, (chunk, end) in enumerate(ends)])


def near_words(counted: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced character.

    Takes distinct words as ``word`` and ``n`` and returns ``a``, ``n_a``,
    ``b``, ``n_b``, each pair once; ``a`` is at least as long as ``b``.

    The longer word gives the chunks. In a word of equal length an edit moves
    nothing; in a shorter one it moves the second chunk by one place. Only the
    grams at those places are made. Each word gives many of them, which Spark's
    estimate from the size of the stored words leaves out, so it is told not to
    gather one side on the driver.
    """
    size = F.length("word")
    chunks = counted.select(F.explode(_signatures("word", size, F.lit(0))).alias("key"), F.col("word").alias("a"), F.col("n").alias("n_a"))
    grams = [_signatures("word", size + shift, F.lit(shift)) for shift in (0, 1)]
    grams = counted.select(F.explode(F.concat(*grams)).alias("key"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    ordered = (F.length("a") > F.length("b")) | (F.col("a") < F.col("b"))
    met = chunks.join(grams.hint("merge"), "key").where(ordered & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "n_a", "b", "n_b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` over ``form``, as ``root``.

    Every step doubles the distance covered, so the number of steps grows with
    the logarithm of the longest way.
    """
    now = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = saved(now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if now.where("moved").isEmpty():
            return now.select("word", "root")
        now = now.select("word", "root")


def group_spellings(words: DataFrame, word_column: str = "word", least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Lead rare spellings to the usual one.

    ``words`` has a row for every occurrence of a word. Words of at least
    ``least_length`` characters that occur ``least_count`` times or more are
    kept. Two are near if one inserted, deleted or replaced character turns one
    into the other. A word's ``form`` is its most frequent near word (the first
    in code-point order of equally frequent ones) if that is ``times`` as
    frequent or more. ``root`` is the last word that forms lead to.

    Returns a row for each word: ``word``, ``form``, ``root``, ``n``,
    ``n_near`` and ``form_n``. Null and empty words are left out, other columns
    ignored. Without words the result is empty.
    """
    kept = words.select(F.col(word_column).cast("string").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = saved(kept.where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    pairs = near_words(counted)
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("word")).alias("near"))
    both = both.unionByName(pairs.select(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("less"), F.col("a").alias("word")).alias("near")))
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    judged = counted.join(best, "word", "left").select(
        "word",
        F.when(usual, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    judged = saved(judged, "spellings")
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
