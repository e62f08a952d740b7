"""Statistics of a text's words, lines and symbols as one Spark expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.llm.words import WORD_PATTERN

WINDOW = 3


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of three words that occur twice or more.

    Most texts repeat no window, which the number of distinct hashes tells.
    For the others, the windows' hashes are sorted with their positions, so
    equal windows are neighbours; each repeated window adds the words up to the
    next one's start.
    """
    windows = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))))

    def again(ordered: Column) -> Column:
        code = lambda i: F.get(ordered, i)["code"]
        return F.filter(ordered, lambda x, i: F.coalesce(x["code"] == code(i + 1), F.lit(False))
                        | ((i > 0) & (x["code"] == code(F.greatest(i - 1, F.lit(0))))))

    def covered(at: Column) -> Column:
        return total(F.transform(at, lambda x, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))).cast("long")))

    def counted(codes: Column) -> Column:
        placed = F.transform(codes, lambda x, i: F.struct(x.alias("code"), i.alias("at")))
        positions = let(F.sort_array(placed), lambda x: F.transform(again(x), lambda y: y["at"]))
        return F.when(F.size(F.array_distinct(codes)) < F.size(codes),
                      let(F.sort_array(positions), covered))

    return F.coalesce(let(windows, counted), F.lit(0).cast("long"))


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole text; a null text has none of each."""
    text = F.coalesce(text, F.lit(""))
    length_left = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_PATTERN))
    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        length_left(r"[^#*$%&|<>]+").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
    ))
