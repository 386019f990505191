"""Column expressions for text lines.

All expressions are Spark built-ins (regular expressions, array higher-order
functions), so they run inside the JVM and need no Python worker.  The
patterns are Java regular expressions; they also work in RE2-based engines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line terminator: CRLF, a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"
# One terminator at the very end of a text.
FINAL_LINE_BREAK = r"(?:\r\n|\r|\n)\z"
# One white-space character: every Unicode White_Space character plus the
# information separators U+001C..U+001F.
WHITE_SPACE = r"[\s\p{Z}\x0B\x1C-\x1F\x85]"
# A token: a maximal run of characters that are not white space.
TOKEN = r"[^\s\p{Z}\x0B\x1C-\x1F\x85]+"
# White space at either end of a text.
EDGE_SPACE = r"\A[\s\p{Z}\x0B\x1C-\x1F\x85]+|[\s\p{Z}\x0B\x1C-\x1F\x85]+\z"
# Characters that are not a letter, a number or an underscore.
NON_WORD = r"[^\p{L}\p{N}_]+"
# Text that starts with a letter, a number or an underscore.
WORD_START = r"\A[\p{L}\p{N}_]"
# A numeric line marker: decimal digits of any script and nothing else.
MARKER = r"\A\p{Nd}+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_line_breaks(text: Column | str) -> Column:
    """Cut a text at every terminator; a final terminator adds no empty piece.

    ``'a\\r\\nb'`` gives ``['a', 'b']``, ``'a\\r'`` gives ``['a']``, ``''`` and
    ``'\\r'`` give ``['']``.  Null stays null.
    """
    return F.split(F.regexp_replace(_col(text), FINAL_LINE_BREAK, ""), LINE_BREAK, -1)


def lowercase(text: Column | str) -> Column:
    """Unicode full lowercase mapping, independent of locale."""
    return F.lower(_col(text))


def tokenize(text: Column | str) -> Column:
    """Tokens of a text: maximal runs of non-white-space characters.

    Punctuation stays attached, no token is empty, and a blank text gives an
    empty array.
    """
    return F.regexp_extract_all(_col(text), F.lit(TOKEN), 0)


def trim_space(text: Column | str) -> Column:
    """Remove white space (in the sense of ``tokenize``) at both ends."""
    return F.regexp_replace(_col(text), EDGE_SPACE, "")


def normalize_name(text: Column | str) -> Column:
    """A registry value trimmed and lowercased; empty becomes null."""
    value = F.lower(trim_space(text))
    return F.when(value != "", value)


def remove_stopwords(tokens: Column | str, stopwords: Iterable[str]) -> Column:
    """Drop tokens equal to a stop word, keeping order and repeats.

    Tokens are compared as they are; lowercase them first for a
    case-insensitive match.
    """
    words = sorted(set(stopwords))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def clean_tokens(line: Column | str, stopwords: Iterable[str]) -> Column:
    """The clean tokens of a line: lowercased tokens without stop words."""
    return remove_stopwords(tokenize(lowercase(line)), stopwords)


def join_tokens(tokens: Column | str) -> Column:
    """Rebuild a text from tokens separated by single spaces."""
    return F.array_join(_col(tokens), " ")


def drop_first_token(tokens: Column | str) -> Column:
    """All tokens but the first; one token gives an empty array."""
    t = _col(tokens)
    return F.slice(t, F.lit(2), F.greatest(F.size(t) - 1, F.lit(0)))


def strip_nonword(tokens: Column | str) -> Column:
    """Delete characters that are not letters, numbers or ``_`` in each token."""
    return F.transform(_col(tokens), lambda t: F.regexp_replace(t, NON_WORD, ""))


def keep_word_tokens(tokens: Column | str) -> Column:
    """Keep tokens whose first character is a letter, a number or ``_``."""
    return F.filter(_col(tokens), lambda t: t.rlike(WORD_START))


def is_marker(token: Column | str) -> Column:
    """True for a non-empty token made only of Unicode decimal digits."""
    return F.coalesce(_col(token).rlike(MARKER), F.lit(False))


def append_line_number(text: Column | str, line_no: Column | str) -> Column:
    """The text followed by one space and the line number in decimal."""
    return F.concat_ws(" ", _col(text), _col(line_no).cast("string"))


def code_point_length(text: Column | str) -> Column:
    """Length of a text in Unicode code points."""
    return F.char_length(_col(text))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
