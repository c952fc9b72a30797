"""Clean and tokenize free-text ingredients into sorted, distinct words.

Training and scoring share these expressions, so the same text always produces the same tokens.
Phrases are comma-separated and no step matches across a comma, so each step can run once over
the whole text instead of once per phrase.
"""

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
)

from stockpot.functions.columns import constant_array

# Units, preparation terms and filler words are removed because they do not identify an ingredient.
UNITS = (
    "oz",
    "ounce",
    "g",
    "gram",
    "kg",
    "lb",
    "pound",
    "cup",
    "tbsp",
    "tsp",
    "ml",
    "l",
)
PREPARATION_TERMS = (
    "to taste",
    "as needed",
    "chopped",
    "sliced",
    "diced",
    "minced",
    "peeled",
    "fresh",
    "dried",
    "ground",
    "optional",
)
FILLER_WORDS = (
    "and",
    "the",
    "for",
    "with",
    "into",
    "onto",
    "from",
    "or",
    "some",
    "other",
    "type",
    "brand",
)

# List characters explicitly: Java's regex engine compiles a list into one bit set but ranges into
# a chain of calls, which is ten times slower when all cores are busy.
_WORD_CHARACTERS = string.ascii_lowercase + string.digits + r"\-"
_LATIN_SPACES = r" \t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\xa0"
_SPACE = rf"[{_LATIN_SPACES}\p{{Z}}]"
_UNICODE_WORD_CHARACTER = r"[\p{L}\p{N}_]"


@dataclass(frozen=True)
class CleaningRules:
    """Rules for which terms the cleaner removes. Terms and words must be lowercase."""

    noise_terms: tuple[str, ...] = UNITS + PREPARATION_TERMS
    filler_words: tuple[str, ...] = FILLER_WORDS
    min_length: int = 3


DEFAULT_RULES = CleaningRules()


def trim_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def normalize_phrases(phrases: Column) -> Column:
    """Trim and lowercase an array of phrases, dropping null and blank ones. Never returns null."""
    non_null = coalesce(phrases.cast("array<string>"), array())
    normalized = transform(non_null, lambda phrase: lower(trim_space(phrase)))
    return F.filter(normalized, lambda phrase: phrase != "")


def split_phrases(text: Column) -> Column:
    """Split text on commas into trimmed, lowercase phrases."""
    return normalize_phrases(split(text, ","))


def strip_parentheticals(text: Column) -> Column:
    """Remove text from each opening parenthesis through the next closing one in the same phrase."""
    return regexp_replace(text, r"\([^),]*+\)", "")


def strip_noise_terms(text: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Remove noise terms from lowercase text unless adjacent to a letter, digit or underscore."""
    if not rules.noise_terms:
        return text
    first_chars = re.escape("".join(sorted({term[0] for term in rules.noise_terms})))
    terms = "|".join(re.escape(term) for term in rules.noise_terms)
    prefilter = f"(?=[{first_chars}])(?<![{string.ascii_lowercase}])"
    # Java lookbehind counts UTF-16 code units, and a letter outside the BMP takes two.
    pattern = rf"{prefilter}(?<!{_UNICODE_WORD_CHARACTER}{{1,2}})(?:{terms})(?!{_UNICODE_WORD_CHARACTER})"
    return regexp_replace(text, pattern, "")


def strip_symbols(text: Column) -> Column:
    """Keep only a-z, digits, hyphens, whitespace and the commas between phrases."""
    return regexp_replace(
        text, rf"[^{_WORD_CHARACTERS},{_LATIN_SPACES}](?<!\p{{Z}})", ""
    )


def split_words(text: Column, min_length: int = 1) -> Column:
    """Extract words of at least ``min_length`` characters from symbol-free text."""
    return regexp_extract_all(text, lit(f"[{_WORD_CHARACTERS}]{{{min_length},}}"), 0)


def extract_tokens(text: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Tokenize symbol-free text, preserving order and dropping short words and filler words."""
    return F.filter(
        split_words(text, rules.min_length), lambda w: ~w.isin(*rules.filler_words)
    )


def text_tokens(text: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Clean comma-separated ingredient text into sorted, distinct tokens. Never returns null."""
    lowered = lower(coalesce(text, lit("")))
    cleaned = strip_symbols(strip_noise_terms(strip_parentheticals(lowered), rules))
    fillers = constant_array(rules.filler_words, "string")
    return sort_array(array_except(split_words(cleaned, rules.min_length), fillers))


def list_tokens(phrases: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Clean and tokenize an array of phrases. Commas inside an element are stripped as symbols."""
    without_commas = transform(
        phrases.cast("array<string>"),
        lambda phrase: replace(phrase, lit(","), lit(";")),
    )
    return text_tokens(array_join(without_commas, ","), rules)
