"""Tokenize account names so that spelling variants can be compared."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    substring,
    transform,
    when,
)

# Match an uppercase run not followed by a lowercase letter, or a run of other letters with an optional leading capital.
_WORD = r"\p{Lu}+(?![\p{Ll}\p{M}])|\p{Lu}?[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"


def name_words(name: str | Column) -> Column:
    """Split a name into lowercase words on punctuation, digits and camelCase boundaries, preserving order."""
    return transform(regexp_extract_all(name, lit(_WORD), 0), lambda word: lower(word))


def name_digits(name: str | Column) -> Column:
    """Extract the digits from a name, or return an empty string if there are none."""
    return regexp_replace(name, r"\P{Nd}", "")


def abbreviations(words: Column) -> Column:
    """Return the variants of a two-word name with one word abbreviated to its initial, or null for other names."""
    first, second = get(words, 0), get(words, 1)
    variants = []
    for word_to_abbreviate, full_word in ((first, second), (second, first)):
        initial = substring(word_to_abbreviate, 1, 1)
        variants += [concat(initial, full_word), concat(full_word, initial)]
    has_two_full_words = (size(words) == 2) & (length(first) > 1) & (length(second) > 1)
    return when(has_two_full_words, array_distinct(array(*variants)))
