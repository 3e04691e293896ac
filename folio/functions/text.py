"""Column functions for text: white space, normalisation, line skipping and buckets.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters of Python's str.split(): U+0009-U+000D, U+001C-U+0020,
# U+0085 and every Unicode space separator (category Z). Java's \s misses most of them.
WHITE_SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"
WHITE_SPACE_RUN = WHITE_SPACE + "+"

# Line separators of plain-text documents; atomic, so that CRLF is always one break.
LINE_BREAK = r"(?>\r\n|\r|\n)"

# Characters whose presence marks a fragment as markup rather than prose.
MARKUP_CHARS = "<>&/"

# Length buckets of words, as (name, smallest length), in report order.
LENGTH_BUCKETS = (("Tiny", 1), ("Small", 2), ("Medium", 5), ("Big", 10))


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(c: str | Column, keep_breaks: bool = False) -> Column:
    """Lower-case, then delete every character but ASCII letters, digits and space.

    Deleting (not replacing) glues words around a newline or an apostrophe; with
    ``keep_breaks`` every white-space character first becomes a space.
    """
    c = col_of(c)
    if keep_breaks:
        c = F.regexp_replace(c, WHITE_SPACE, " ")
    return F.regexp_replace(F.lower(c), "[^a-z0-9 ]+", "")


def split_white_space(c: str | Column) -> Column:
    """The non-empty tokens between runs of white space, as an array."""
    return F.filter(F.split(col_of(c), WHITE_SPACE_RUN), lambda t: t != "")


def split_spaces(c: str | Column) -> Column:
    """The non-empty tokens between runs of U+0020 (for normalised text)."""
    return F.filter(F.split(col_of(c), " +"), lambda t: t != "")


def skip_lines(c: str | Column, n: int = 8) -> Column:
    """The text after the n-th line break (CRLF, CR or LF); '' when there are fewer breaks."""
    if n <= 0:
        return col_of(c)
    pattern = r"(?s)^(?:[^\r\n]*+" + LINE_BREAK + "){" + str(n) + "}(.*)"
    return F.regexp_extract(col_of(c), pattern, 1)


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (the same set as ``WHITE_SPACE``)."""
    return F.regexp_replace(col_of(c), "^" + WHITE_SPACE_RUN + "|" + WHITE_SPACE_RUN + "$", "")


def contains_any(c: str | Column, chars: str = MARKUP_CHARS) -> Column:
    """True when the string holds any of ``chars``."""
    klass = "".join("\\" + ch if ch in "\\^-]" else ch for ch in chars)
    return col_of(c).rlike("[" + klass + "]")


def length_bucket(c: str | Column) -> Column:
    """Tiny (1 character), Small (2-4), Medium (5-9) or Big (10 or more)."""
    n = F.length(col_of(c))
    top_name, top_low = LENGTH_BUCKETS[-1]
    expr = F.when(n >= top_low, F.lit(top_name))
    for name, low in reversed(LENGTH_BUCKETS[:-1]):
        expr = expr.when(n >= low, F.lit(name))
    return expr


def bucket_order(c: str | Column) -> Column:
    """Report position 1-4 of a length bucket name."""
    expr = None
    for i, (name, _low) in enumerate(LENGTH_BUCKETS, 1):
        expr = F.when(col_of(c) == name, F.lit(i)) if expr is None else expr.when(col_of(c) == name, F.lit(i))
    return expr


def directory_of(path: str | Column) -> Column:
    """The directory name just above a file: the path segment before the last '/'."""
    return F.element_at(F.split(col_of(path), "/"), -2)
