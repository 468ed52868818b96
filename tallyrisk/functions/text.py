"""Tokenisation and keyword matching for bank statement descriptions.

A word is a sequence of the letters a-z in the lowercased text. Digits, punctuation and all other
letters are delimiters, so "BET365" contains the word "bet" and "SHERBET" does not.
"""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = "[a-z]+"
_WORD_SEPARATOR = "[^a-z]+"
# A payment reference such as "REF 3142" or "reference: 77".
_REFERENCE = "(?<![a-z])ref(?:erence)?[ .:#]*+[0-9]"


def lower_text(text: Column | str) -> Column:
    """Lowercase using default Unicode rules, regardless of JVM locale. Treat null as empty."""
    lowered = F.lower(F.collate(F.coalesce(text, F.lit("")), "UNICODE"))
    return F.collate(lowered, "UTF8_BINARY")


def clean_text(text: Column | str) -> Column:
    """Normalise text to lowercase words separated by single spaces."""
    return F.trim(F.regexp_replace(lower_text(text), _WORD_SEPARATOR, " "))


def wording(text: Column | str) -> Column:
    """Like `clean_text`, but strip payment references so the result is stable across payments."""
    without_references = F.regexp_replace(lower_text(text), _REFERENCE, " ")
    return F.trim(F.regexp_replace(without_references, _WORD_SEPARATOR, " "))


def words(text: Column | str) -> Column:
    """Tokenise text into an array of words, preserving order and duplicates."""
    return F.regexp_extract_all(lower_text(text), F.lit(_WORD), 0)


def has_keyword(lowered: Column, keywords: Iterable[str]) -> Column:
    """Check `lower_text` or `clean_text` output for a whole-word match of any keyword or phrase.

    Most texts do not match, so a substring prefilter avoids running the regex on them.
    """
    phrases = [
        tokens for keyword in keywords if (tokens := re.findall(_WORD, keyword.lower()))
    ]
    if not phrases:
        return F.lit(False)
    prefilter = reduce(or_, (lowered.contains(phrase[0]) for phrase in phrases))
    pattern = "|".join(_WORD_SEPARATOR.join(phrase) for phrase in phrases)
    return prefilter & lowered.rlike(f"(?<![a-z])(?:{pattern})(?![a-z])")
