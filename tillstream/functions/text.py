"""Tokenization and term matching for product titles and search keywords.

A token is one Han character or a maximal run of other letters and digits, lower-cased and not otherwise
normalised. Each search term gets its own regex, which matches exactly the tokens equal to that term and
is several times faster than tokenizing and lower-casing every title.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.reuse import built_once
from tillstream.functions.values import as_column

# The literal letter beyond U+FFFF is redundant in the class, but makes Java evaluate lookbehinds by code point.
_WORD_CHARACTER = r"[\p{L}\p{N}𐐀&&[^\p{IsHan}]]"
_TOKEN = rf"\p{{IsHan}}|{_WORD_CHARACTER}+"


@built_once
def tokens(text: Column | str) -> Column:
    """Return the text's tokens in order. They are extracted before lower-casing, which can produce combining marks."""
    joined_tokens = F.array_join(F.regexp_extract_all(text, F.lit(_TOKEN), 0), " ")
    return F.array_remove(F.split(F.lower(joined_tokens), " "), "")


def token_set(text: Column | str) -> Column:
    """Return the text's distinct tokens, sorted by code point."""
    return F.sort_array(F.array_distinct(tokens(text)))


def token_count(text: Column | str) -> Column:
    return F.regexp_count(text, F.lit(_TOKEN))


@cache
def _uppercase_variants() -> dict[str, str]:
    """Map each case-folded letter to its uppercase and titlecase variants."""
    variants = defaultdict(str)
    for character in map(chr, range(0x20000)):
        if character.lower() != character:
            variants[character.casefold()] += character
    return dict(variants)


def _word_pattern(word: str) -> str:
    """Build a regex that matches whole tokens whose lowercase form is ``word``."""
    # Tokenization never extracts a combining dot, so it can only come from lower-casing a dotted capital I.
    letters = word.replace("İ".lower(), "İ")
    char_classes = []
    for i, letter in enumerate(letters):
        variants = dict.fromkeys(
            letter + _uppercase_variants().get(letter.casefold(), "")
        )
        valid_variants = (
            variant
            for variant in variants
            if (letters[:i] + variant + letters[i + 1 :]).lower() == word
        )
        char_classes.append(f"[{''.join(valid_variants)}]")
    # Match the first letter before evaluating the more expensive lookbehind.
    return f"{char_classes[0]}(?<!{_WORD_CHARACTER}.){''.join(char_classes[1:])}(?!{_WORD_CHARACTER})"


def keyword_patterns(spark: SparkSession, keyword: str) -> list[str]:
    """Return one regex per distinct keyword token. Spark tokenizes the keyword with the same rules as titles."""
    terms = token_set(F.lit(keyword))
    han_terms = F.filter(terms, lambda term: term.rlike(r"\p{IsHan}"))
    han_chars, words = (
        spark.sql("VALUES (0)")
        .select(han_terms, F.array_except(terms, han_terms))
        .first()
    )
    return [*han_chars, *map(_word_pattern, words)]


def matches_all(text: Column | str, patterns: Sequence[str]) -> Column:
    """Return whether the text contains every search term, or false if there are no terms."""
    return reduce(and_, map(as_column(text).rlike, patterns), F.lit(bool(patterns)))


def matches_any(text: Column | str, patterns: Sequence[str]) -> Column:
    return as_column(text).rlike("|".join(patterns)) if patterns else F.lit(False)


def matched_terms(text: Column | str, patterns: Sequence[str]) -> Column:
    """Count the search terms that appear in the text."""
    return sum(
        (as_column(text).rlike(pattern).cast("int") for pattern in patterns), F.lit(0)
    )


def occurrences(text: Column | str, *patterns: str) -> Column:
    """Count the tokens in the text that match any search term."""
    return F.regexp_count(text, F.lit("|".join(patterns)))


def highlight_terms(
    text: Column | str, patterns: Sequence[str], open_tag: str, close_tag: str
) -> Column:
    """Wrap each token that matches a search term in the given tags."""
    open_tag, close_tag = (
        tag.replace("\\", "\\\\").replace("$", "\\$") for tag in (open_tag, close_tag)
    )
    return F.regexp_replace(text, "|".join(patterns), f"{open_tag}$0{close_tag}")
