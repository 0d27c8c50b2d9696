"""Expressions for text normalization, tokenization and word-count formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

# Use explicit character classes: Java's \w is ASCII-only, and its Unicode variant also matches combining marks.
WORD = r"[\p{L}\p{N}_]+"
NON_ASCII = r"[^\x00-\x7F]+"
COUNT_SEPARATOR = ":\t\t"


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using Unicode's default rules.

    Plain `lower` depends on the JVM locale; a Turkish locale, for example, maps I to dotless i (U+0131).
    """
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def tokenize(text: ColumnOrName) -> Column:
    """Split text into lowercase words: maximal runs of Unicode letters, numbers and underscores."""
    return F.regexp_extract_all(lower_case(text), F.lit(WORD), 0)


def ascii_only(word: ColumnOrName) -> Column:
    """Remove non-ASCII characters without transliterating them."""
    return F.regexp_replace(word, NON_ASCII, "")


def format_count_line(word: ColumnOrName, count: ColumnOrName) -> Column:
    """Format one line of a word list: the word, a colon, two tabs and the count."""
    return F.concat(word, F.lit(COUNT_SEPARATOR), as_column(count).cast("string"))
