"""Word-count rules as column expressions.

Lines split on runs of comma, space, period, tab, carriage return, line feed
and the brackets ``( ) [ ] { }``.  A token is a stop word when, lower-cased and
stripped of leading and trailing ASCII punctuation, it is in the stop list.
Surviving tokens lose every ASCII punctuation mark and are lower-cased unless
the count is case-sensitive.  Java's ``\\p{Punct}`` is exactly the 32 ASCII
punctuation marks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators of the word count.
DELIMITERS = r"[, .\t\r\n()\[\]{}]+"
EDGE_PUNCTUATION = r"^\p{Punct}+|\p{Punct}+$"
ANY_PUNCTUATION = r"\p{Punct}"
EDGE_WHITESPACE = r"^\s+|\s+$"


def tokens(text: Column | str) -> Column:
    """Array of the non-empty tokens of a line."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(text, DELIMITERS), lambda t: t != "")


def stop_key(token: Column | str) -> Column:
    """The form of a token that is looked up in the stop list."""
    token = F.col(token) if isinstance(token, str) else token
    return F.lower(F.regexp_replace(token, EDGE_PUNCTUATION, ""))


def strip_punctuation(token: Column | str) -> Column:
    """The token without any ASCII punctuation mark (``re-rate`` -> ``rerate``)."""
    token = F.col(token) if isinstance(token, str) else token
    return F.regexp_replace(token, ANY_PUNCTUATION, "")


def fold_case(word: Column | str, case_sensitive: bool) -> Column:
    """Unicode lower case unless the count is case-sensitive."""
    word = F.col(word) if isinstance(word, str) else word
    return word if case_sensitive else F.lower(word)


def normalize_stop_word(word: Column | str) -> Column:
    """A stop-list entry trimmed of surrounding white space and lower-cased."""
    word = F.col(word) if isinstance(word, str) else word
    return F.lower(F.regexp_replace(word, EDGE_WHITESPACE, ""))


def check_flag(case_sensitive) -> bool:
    """Refuse anything but a real boolean for the case flag."""
    if not isinstance(case_sensitive, bool):
        raise ValueError(f"case_sensitive must be True or False, got {case_sensitive!r}")
    return case_sensitive
