"""Column expressions for splitting, trimming and searching strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    btrim,
    coalesce,
    concat,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    trim,
    when,
    zip_with,
)

from lotmend.functions.columns import ColumnOrName, as_column, is_true

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"
LINE_BREAK = r"\r\n|\r|\n"

# Supported key file layouts.
LAYOUT_LINES = "lines"
LAYOUT_COMMAS = "commas"


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def _strip_bom(text: ColumnOrName) -> Column:
    text = as_column(text)
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_lines(text: ColumnOrName) -> Column:
    """Split file contents into lines. A trailing line break does not add an empty line."""
    content = _strip_bom(text)
    lines = split(regexp_replace(content, rf"(?:{LINE_BREAK})\z", ""), LINE_BREAK)
    return when(content == "", array().cast("array<string>")).otherwise(lines)


def split_on_separator(text: ColumnOrName, separator: str = ",") -> Column:
    """Split file contents on a separator. Empty values are kept and quoting is not supported."""
    return split(_strip_bom(text), rf"\Q{separator}\E")


def split_list(text: ColumnOrName, layout: ColumnOrName) -> Column:
    """Split a key file into untrimmed values according to its layout."""
    return when(as_column(layout) == LAYOUT_COMMAS, split_on_separator(text)).otherwise(
        split_lines(text)
    )


def contains_ignore_case(text: ColumnOrName, term: str) -> Column:
    """Return true if the text contains the term, ignoring Unicode case. Never null."""
    return is_true(lower(text).contains(lower(lit(term))))


def quote_value(value: ColumnOrName, quote: str = "'", suffix: str = "") -> Column:
    """Wrap the value in quotes and append a suffix. Nothing is escaped."""
    return concat(lit(quote), value, lit(quote + suffix))


def mask_numbers(text: ColumnOrName) -> Column:
    """Normalize text: lowercase it, replace numbers with ``#`` and collapse whitespace."""
    masked = regexp_replace(lower(text), "[0-9]+", "#")
    return trim(regexp_replace(masked, r"\p{IsWhite_Space}+", " "))


def longest_common_prefix(first: Column, second: Column) -> Column:
    """Return the longest common prefix of two strings, or an empty string if either is null."""
    char_matches = zip_with(
        _split_chars(first), _split_chars(second), lambda a, b: a.eqNullSafe(b)
    )
    prefix_length = array_position(array_append(char_matches, False), False) - 1
    return coalesce(left(first, prefix_length.cast("int")), lit(""))


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def char_ngrams(text: ColumnOrName, n: int) -> Column:
    """Return the distinct character n-grams, each ``n`` code points long."""
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))."), 1))
