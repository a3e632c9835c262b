"""URL parsing and lexical feature extraction. URLs are never decoded, resolved or fetched."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    col,
    greatest,
    length,
    lit,
    lower,
    regexp_extract,
    size,
    split,
    substring_index,
    transform,
    translate,
    xxhash64,
    zeroifnull,
)

from millrace.llm.batches import batched_text_udf


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract `host` (after the first `://`, ASCII-lowercased), `path` and `query`. Missing parts are empty strings.

    The host includes any port or user name.
    """
    text = coalesce(url, lit(""))
    host, path, query = (
        regexp_extract(text, r"://([^/?#]*)([^?#]*)\??([^#]*)", group)
        for group in (1, 2, 3)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
        "query": query,
    }


def suffixes() -> dict[str, Column]:
    """Hash the top-level domain, domain and file extension from the `parse_url_parts` columns into reputation keys.

    Each hash includes the suffix type, so equal strings of different types get different keys.
    """
    suffix_cols = {
        "top_level": substring_index("host", ".", -1),
        "domain": substring_index("host", ".", -2),
        "extension": lower(regexp_extract("path", r"\.(\w{1,5})\z", 1)),
    }
    return {
        suffix_type: xxhash64(lit(suffix_type), suffix)
        for suffix_type, suffix in suffix_cols.items()
    }


def lexical_features() -> dict[str, Column]:
    """Compute lengths, depths, digit ratios, entropies and parameter counts from `url` and its `parse_url_parts` columns."""
    parts = {"url": coalesce("url", lit(""))} | {
        name: col(name) for name in ("host", "path", "query")
    }
    entropy_udf = batched_text_udf(byte_entropy, "double")
    features = {}
    for name, part in parts.items():
        features[f"{name}_length"] = length(part)
        features[f"{name}_digit_ratio"] = _count_chars(part, string.digits) / greatest(
            length(part), lit(1)
        )
        features[f"{name}_entropy"] = entropy_udf(part)
    path_segments = array_remove(split("path", "/"), "")
    query_params = array_remove(split("query", "&"), "")
    return features | {
        "host_depth": _count_chars(parts["host"], "."),
        "host_hyphens": _count_chars(parts["host"], "-"),
        "host_extras": _count_chars(parts["host"], ":@"),
        "path_depth": size(path_segments),
        "repeated_steps": size(path_segments) - size(array_distinct(path_segments)),
        "longest_step": zeroifnull(array_max(transform(path_segments, length))),
        "parameters": size(query_params),
        "longest_parameter": zeroifnull(array_max(transform(query_params, length))),
        "escapes": _count_chars(parts["url"], "%"),
    }


def byte_entropy(texts: pa.Array) -> pa.Array:
    """Return the Shannon entropy, in bits, of each text's UTF-8 bytes. Texts must be non-null."""
    encoded = texts.cast(pa.binary()).to_pylist()
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    text_byte_keys = 256 * np.repeat(np.arange(len(encoded)), lengths) + np.frombuffer(
        b"".join(encoded), np.uint8
    )
    unique_keys, counts = np.unique(text_byte_keys, return_counts=True)
    probabilities = counts / lengths[unique_keys // 256]
    return pa.array(
        np.bincount(
            unique_keys // 256, probabilities * np.log2(1 / probabilities), len(encoded)
        )
    )


def _count_chars(text: Column, characters: str) -> Column:
    return length(text) - length(translate(text, characters, ""))
