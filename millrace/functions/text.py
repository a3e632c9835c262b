"""Expressions for sentence splitting, tokenisation, and parsing paths, tags and URLs."""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from millrace.functions.columns import ColumnOrName, as_column

LATIN_CYRILLIC_DIGITS = "a-zа-я0-9"


def split_sentences(text: ColumnOrName) -> Column:
    """Split text on full stops, exclamation marks and question marks."""
    return split(text, r"[.!?]+")


def sentences(text: ColumnOrName) -> Column:
    """Return the non-empty sentences, lower-cased and trimmed, with line breaks replaced by spaces."""
    normalised = transform(
        split_sentences(regexp_replace(text, r"[\n\r]", " ")), lambda s: trim(lower(s))
    )
    return array_remove(normalised, "")


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving the order and duplicates of the remaining tokens."""
    return (
        F.filter(tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else tokens
    )


def clean_words(text: ColumnOrName, alphabet: str = LATIN_CYRILLIC_DIGITS) -> Column:
    """Lower-case the text, remove characters outside `alphabet` from each word, and split on whitespace."""
    return _extract_matches(
        regexp_replace(lower(text), rf"[^{alphabet}\s]+", ""), r"\S+"
    )


def ascii_tokens(text: ColumnOrName) -> Column:
    """Extract lower-cased tokens of ASCII letters, digits and underscores."""
    return _extract_matches(lower(text), r"[a-z0-9_]+")


def word_tokens(text: ColumnOrName) -> Column:
    """Extract lower-cased tokens of two or more Unicode letters, digits or underscores."""
    return _extract_matches(lower(text), r"[\p{L}\p{N}_]{2,}")


def markup_free_tokens(text: ColumnOrName, shortest: int = 3) -> Column:
    """Strip markup tags, digits and underscores, then extract lower-cased tokens of at least `shortest` letters."""
    stripped = regexp_replace(lower(text), r"<[^>]*+>", " ")
    return _extract_matches(
        regexp_replace(stripped, r"[0-9_]+", ""), rf"\p{{L}}{{{shortest},}}"
    )


def path_levels(path: ColumnOrName, count: int) -> list[Column]:
    """Return the first `count` levels of an `a/b/c` path; missing levels are '', and a null path gives nulls."""
    padded = split(concat(as_column(path), lit("/" * count)), "/", count + 1)
    return [padded[level] for level in range(count)]


def single_label_index(tags: Column, labels: Sequence[str]) -> Column:
    """Return the index in `labels` of the label found in `tags`, or null unless exactly one label matches."""
    label_array = lit(list(labels))
    matches = array_intersect(label_array, tags)
    return when(
        size(matches) == 1, array_position(label_array, get(matches, 0)) - 1
    ).cast("int")


def link_handle(url: ColumnOrName, domains: Sequence[str]) -> Column:
    """Extract the path of an HTTP(S) URL whose host is directly under one of `domains`; return null otherwise.

    The host may be prefixed with `www.` and `m.`. Leading slashes, the query string and the fragment are excluded.
    """
    host_pattern = rf"\Ahttps?://(?:www\.)?(?:m\.)?[a-z0-9-]+\.(?:{'|'.join(map(re.escape, domains))})/+"
    return when(
        as_column(url).rlike(host_pattern),
        regexp_extract(url, host_pattern + "([^?#]*)", 1),
    )
