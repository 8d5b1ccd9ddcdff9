"""Token rules for post text and plain text lines.

Post tokens: '#' (hashtag) or '@' (mention) at the start of the text or
right after whitespace, followed by the longest run of Unicode letters,
digits and '_'. The token name excludes the sign and keeps its case. So
e-mail addresses, 'RT@x', 'a#b', URL fragments, '##' and a lone sign are not
tokens, and trailing punctuation ('#tag,', '@user:') is not part of a name.

Words: a line is split on every single space; trailing spaces are removed
first and lines made only of spaces give no words. Leading and inner empty
pieces count as the word ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_CHARS = r"[\p{L}\p{N}_]"
_LEAD = r"(?U)(?:^|(?<=\s))"


def token_regex(sign: str) -> str:
    return _LEAD + "\\" + sign + "(" + NAME_CHARS + "+)"


HASHTAG_REGEX = token_regex("#")
MENTION_REGEX = token_regex("@")


def hashtags(text: Column) -> Column:
    """Array of hashtag names in order of appearance, repeats kept."""
    return F.regexp_extract_all(text, F.lit(HASHTAG_REGEX), 1)


def mentions(text: Column) -> Column:
    """Array of mentioned names in order of appearance, repeats kept."""
    return F.regexp_extract_all(text, F.lit(MENTION_REGEX), 1)


def words(line: Column, drop_empty: bool = False) -> Column:
    """Words of a line (see module docstring); empty array for space-only
    lines. ``drop_empty`` also drops the empty words."""
    trimmed = F.rtrim(line)  # spaces only: tabs and line breaks are part of words
    only_spaces = (trimmed == "") & (line != "")
    out = F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))
    return F.filter(out, lambda w: w != "") if drop_empty else out
