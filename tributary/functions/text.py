"""Text functions: UTF-8 decoding and the three word splitters.

All are built-in expressions. The splitters return an array column, which
operators explode into one row per word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters other than ASCII letters, digits and underscore (the ASCII
# meaning of \W; accented letters count as separators), and runs of them.
NON_WORD = r"[^A-Za-z0-9_]"
NON_WORD_RUN = NON_WORD + "+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(payload: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(_col(payload).cast("string"))


def split_spaces(text: Column | str) -> Column:
    """Split at every single space; every piece is a word, empty ones too.

    A line with n spaces gives n + 1 words, and an empty line one empty word.
    """
    return F.split(_col(text), " ", -1)


def _split_dropping_trailing(text: Column, char: str, separator: str) -> Column:
    """Split at ``separator`` (made of ``char`` characters) and drop empty
    pieces at the end, as the JVM's String.split does: a text with no
    separator comes back whole (so an empty line keeps its one empty word)
    and a text of separators only gives none.

    Trailing separators are removed before the split instead of filtering
    the pieces afterwards, which keeps the expression in generated code. The
    trailing run is matched possessively and only from the start of a run,
    so the match stays linear in the line's length.
    """
    only_separators = text.rlike(rf"^{char}+\z")
    stripped = F.regexp_replace(text, rf"(?<!{char}){char}++\z", "")
    pieces = F.split(stripped, separator, -1)
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(pieces)


def split_spaces_trimmed(text: Column | str) -> Column:
    """Split at single spaces, then drop empty pieces at the end of the line.

    An empty line still gives one empty word; a line of spaces gives none.
    """
    return _split_dropping_trailing(_col(text), " ", " ")


def normalized_words(text: Column | str) -> Column:
    """Lowercase, split at runs of non-word characters, drop trailing empties.

    Lowercasing is full Unicode; the split keeps only ASCII letters, digits
    and underscore inside words. ``"!Hé, b_c!"`` gives ``["", "h", "b_c"]``
    and an empty line gives one empty word.
    """
    return _split_dropping_trailing(F.lower(_col(text)), NON_WORD, NON_WORD_RUN)


def has_keyword(text: Column | str, keywords: list[str]) -> Column:
    """True when the normalised words of ``text`` contain any keyword."""
    words = F.split(F.lower(_col(text)), NON_WORD_RUN, -1)
    return F.arrays_overlap(words, F.array(*[F.lit(k.lower()) for k in keywords]))
