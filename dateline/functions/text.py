"""Text cleaning and tokenization.

Character classes list their members explicitly so that Java can use a lookup table. A class with
several ranges is evaluated through a chain of calls, which is ten times slower on many cores.
"""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACEHOLDER = " "
"""Placeholder for the title, description and text of an article whose page could not be scraped."""

_LETTERS_AND_DIGITS = string.ascii_letters + string.digits
_ASCII_WHITE_SPACE = r" \t\n\x0b\f\r"

# Whitespace other than a plain space: Unicode whitespace, including no-break spaces, and the
# separators U+001C to U+001F. The first check is a fast path that skips printable ASCII.
_NON_PRINTABLE_WHITE_SPACE = r"\P{Print}(?<=[\p{IsWhite_Space}\x1c-\x1f])"


def collapse_white_space(text: Column) -> Column:
    """Trim Unicode whitespace and collapse each internal run to a single space."""
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(text, _NON_PRINTABLE_WHITE_SPACE, " "), "  +", " "
        )
    )


def split_at_white_space(text: Column) -> Column:
    """Split text on Unicode whitespace, dropping empty tokens."""
    return F.array_remove(F.split(collapse_white_space(text), " "), "")


def strip_special(text: Column) -> Column:
    """Remove all characters except ASCII letters, digits and ASCII whitespace."""
    return F.regexp_replace(text, f"[^{_LETTERS_AND_DIGITS}{_ASCII_WHITE_SPACE}]", "")


def strip_non_alphanumeric(text: Column) -> Column:
    """Remove all characters except ASCII letters and digits."""
    return F.regexp_replace(text, f"[^{_LETTERS_AND_DIGITS}]", "")


def join_text(*parts: Column | str) -> Column:
    """Join with single spaces. Null parts are skipped, so the result is never null."""
    return F.concat_ws(" ", *parts)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def is_word(candidate: str) -> bool:
    """Check whether the string is a token that ``terms`` could produce."""
    return re.fullmatch("[a-z0-9_]+", candidate) is not None


def terms(column: str, stop_words: Iterable[str] = ()) -> Column:
    """Tokenize a column into lowercase words, preserving order and removing stop words.

    A word is a maximal run of ASCII letters, digits and underscores. The expression is built as a
    SQL string because ``isin`` makes several JVM calls for every listed word.
    """
    excluded_words = [
        "",
        *sorted(filter(is_word, {word.lower() for word in stop_words})),
    ]
    excluded_sql = ", ".join(f"'{word}'" for word in excluded_words)
    tokens_sql = f"split(lower(coalesce(`{column}`, '')), '[^{_LETTERS_AND_DIGITS}_]')"
    return F.expr(f"filter({tokens_sql}, piece -> piece NOT IN ({excluded_sql}))")


def has_word(lower_text: Column, word: str) -> Column:
    """Check lowercase text for a whole-word match. A cheap substring check rules out most rows."""
    if not is_word(word):
        return F.lit(False)
    return lower_text.contains(word) & lower_text.rlike(rf"{word}(?<!\w{word})(?!\w)")
