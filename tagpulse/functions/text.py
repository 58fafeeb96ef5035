"""Tokenising post text and matching hashtags.

A token ends at a space, a carriage return or a line feed, and nowhere else:
a tab, a no-break space or punctuation stays inside the token, so ``#VRN!``
and ``#VRN#QLX`` are single tokens that name no watched tag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only token separators: space, CR and LF.
SEPARATOR_PATTERN = "[ \r\n]"
HASH = "#"


def token_array(text: Column) -> Column:
    """The non-empty tokens of ``text`` in order; NULL text gives NULL."""
    return F.filter(F.split(text, SEPARATOR_PATTERN, -1), lambda w: w != F.lit(""))


def is_hashtag(word: Column) -> Column:
    """True when the token starts with the ASCII hash sign (a bare ``#`` included)."""
    return word.startswith(HASH)


def fold(word: Column) -> Column:
    """Full Unicode upper case, the form watched tags are compared in (``#kıv`` -> ``#KIV``)."""
    return F.upper(word)
