"""Line-first cleaning of documents, in DataFrame expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
SENTENCE_END = r"""[.!?…:;。！？]["'”’»)\]]*$"""
# Phrases of site furniture, matched as whole words in a short lower-cased line.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "click here", "read more", "sign up", "log in", "subscribe to our", "share this", "enable javascript", "lorem ipsum",
)
FURNITURE = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{N}}])"
BOILERPLATE_WORDS = 12
# The end of a line whose sentence does not go on in lower case on the next one.
LAST_LINE_END = r"\n(?![ \t]*\p{Ll})"
# A line with this share of menu separators among its words is navigation.
SEPARATOR_SHARE = 0.3
# Lines from this length on are prose even without closing punctuation.
LONG_LINE = 10
SYMBOL_SHARE = 0.5
KEPT_SHARE = 0.5


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_list(text: Column) -> Column:
    """Words of a text; none for null and blank texts."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(F.coalesce(F.length(bare), F.lit(0)) == 0, F.array().cast("array<string>")).otherwise(
        F.split(bare, r"[\x20\x09-\x0D]+"))


def removed_chars(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column, window: int = 5) -> Column:
    """Words that lie in a window of ``window`` words found twice or more in the text."""
    def covered(runs: Column) -> Column:
        # Runs sorted with their positions: equal ones are neighbours.
        placed = F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        twice = let(placed, lambda p: F.filter(p, lambda x, k: (
            (k > 0) & (F.get(p, k - 1)["x"] == x["x"])) | F.coalesce(F.get(p, k + 1)["x"] == x["x"], F.lit(False))))
        return let(F.sort_array(F.transform(twice, lambda x: x["i"])), lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(window)), F.lit(window))),
            F.lit(0), lambda total, x: total + x))

    def count(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(w) - window),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))
        return F.when(F.size(w) <= window, 0).otherwise(
            let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r))))
    return let(words, count)


def closed(text: Column) -> Column:
    return F.rtrim(text).rlike(SENTENCE_END)


def line_passes(line: Column, ends_well: Column) -> Column:
    """The rules of a single line; a blank line passes.  ``ends_well``: whether the lines
    on which it goes on end with closing punctuation."""
    n_words = F.size(F.split(F.btrim(line, F.lit(SPACES)), r"[\x20\x09-\x0D]+"))
    separators = removed_chars(line, "|»›•·>")
    navigation = separators >= F.greatest(F.lit(2.0), n_words * SEPARATOR_SHARE)
    symbols = removed_chars(line, SYMBOLS) >= F.greatest(F.lit(3.0), n_words * SYMBOL_SHARE)
    furniture = (n_words <= BOILERPLATE_WORDS) & F.lower(line).rlike(FURNITURE)
    return (F.btrim(line, F.lit(SPACES)) == "") | (
        (ends_well | (n_words >= LONG_LINE) | closed(line)) & ~navigation & ~symbols & ~furniture)


def passing_lines(text: Column) -> Column:
    """Lines that pass, each judged with the lines on which its sentence goes on."""
    return F.flatten(F.transform(F.split(text, LAST_LINE_END), lambda lines: let(closed(lines), lambda ends_well: F.filter(
        F.split(lines, "\n"), lambda line: line_passes(line, ends_well)))))


def check_lines(docs: DataFrame, text_column: str = "text", result: str = "quality") -> DataFrame:
    """Judge each document by its lines.

    Adds a struct, by default ``quality``, to the rows: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words``
    (words in five-word windows that occur twice), ``base_failed``, ``cleaned`` (the text
    without lines that fail a rule) and ``kept``.

    ``base_failed``: fewer than 10 words, or over a fifth of them repeated.  Lines fail
    as navigation, as symbols, as site furniture, or as short lines without closing
    punctuation, unless the next lines carry them on in lower case to such an end.  A document is kept if the base holds and its passing lines have half
    of its characters or more.  Null, empty and blank texts have no words and go.
    Every row is judged alone, so repeated rows get equal results.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.split(text, "\n")
    filled = F.filter(lines, lambda x: F.btrim(x, F.lit(SPACES)) != "")
    # A generated column is computed once, wherever later expressions use it.
    counts = docs.select("*", F.explode(F.transform(F.array(word_list(text)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        removed_chars(text, SYMBOLS).cast("long").alias("n_symbols"),
        let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        F.array_join(passing_lines(text), "\n").alias("cleaned")))).alias(result))
    got = {c: F.col(result)[c] for c in ("n_words", "word_chars", "n_repeat_words", "cleaned")}
    failed = (got["n_words"] < 10) | (100 * got["n_repeat_words"] > 20 * got["n_words"])
    enough = F.length(F.translate(got["cleaned"], SPACES, "")) >= KEPT_SHARE * got["word_chars"]
    return counts.withColumn(result, F.col(result).withField("base_failed", failed)
                             .withField("kept", ~failed & enough))
