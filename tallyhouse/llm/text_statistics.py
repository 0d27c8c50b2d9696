"""Word, symbol and repetition statistics for a single text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import let

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def _repeated_window_starts(words: Column) -> Column:
    """Return the sorted start positions of repeated word windows. Sorting by hash makes duplicates adjacent."""

    def window_at(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def keep_duplicates(windows: Column) -> Column:
        def is_equal(left: Column, right: Column) -> Column:
            return (left["hash"] == right["hash"]) & (
                window_at(left["at"]) == window_at(right["at"])
            )

        return F.filter(
            windows,
            lambda w, i: is_equal(w, F.get(windows, i - 1))
            | is_equal(w, F.get(windows, i + 1)),
        )

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    hashed = F.transform(
        starts,
        lambda start: F.struct(
            F.xxhash64(window_at(start)).alias("hash"), start.alias("at")
        ),
    )
    return F.sort_array(let(F.sort_array(hashed), keep_duplicates)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted `starts`, without double-counting overlaps."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Runs in O(n log n) time for n words.

    The fields are `n_words`, `word_chars` (total word length), `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in any three-word window that occurs more than once).
    """
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_counts(words: Column) -> Column:
        n_repeat_words = let(_repeated_window_starts(words), _count_covered_words)
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW, n_repeat_words
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    return let(extract_words(text), compute_counts)


def is_short_or_repetitive(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
