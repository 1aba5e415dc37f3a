"""Text expressions: tokenising, lower-casing, term filtering and stop words.

All of these are built-in Spark expressions, so they run inside the JVM next
to the scan.  The token class is spelled out instead of ``\\w`` because Java's
``\\w`` is ASCII-only: a token is a maximal run of Unicode letters (L*),
Unicode numbers (N*) or underscore.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# Terms shorter than this many code points are ignored by the vectorisers.
MIN_TERM_CHARS = 2


def tokenize(text: Column) -> Column:
    """Word tokens of ``text`` in order, case kept; NULL or empty text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), empty_strings())


def lowercase(tokens: Column) -> Column:
    """Unicode full lower-case mapping applied to each token separately.

    Per token, so a capital sigma at the end of a token becomes final sigma and
    a dotted capital I becomes ``i`` plus a combining dot inside the token.
    """
    return F.transform(tokens, lambda t: F.lower(t))


def lowercase_tokens(text: Column) -> Column:
    return lowercase(tokenize(text))


def long_terms(tokens: Column, min_chars: int = MIN_TERM_CHARS) -> Column:
    """Tokens with at least ``min_chars`` code points."""
    return F.filter(tokens, lambda t: F.char_length(t) >= min_chars)


def drop_words(tokens: Column, words: Iterable[str]) -> Column:
    """Remove every token equal to one of ``words``; order and repeats of the rest are kept."""
    word_list = sorted(set(words))
    if not word_list:
        return tokens
    stop = F.array(*[F.lit(w) for w in word_list])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))



def empty_strings() -> Column:
    return F.array().cast("array<string>")
