"""Join patterns. A side is broadcast only when its size is known; otherwise adaptive query execution decides."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from millrace.execution import materialize
from millrace.functions.sampling import SEED, random_sort_key
from millrace.operators.ordering import (
    find_skewed_groups,
    with_row_numbers,
    split_by_groups,
    top_per_group,
)

BROADCAST_ROWS = 200_000

# Target number of rows per salt bucket of a hot key.
ROWS_PER_SALT = 256

# Maximum number of salted keys, and of salt buckets per key. This bounds the broadcast list of hot keys; any key
# left off the list accounts for at most 1 / SALT_LIMIT of all rows.
SALT_LIMIT = 100_000


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count bound, `max_rows`, is at most `BROADCAST_ROWS`."""
    return broadcast(rows) if max_rows <= BROADCAST_ROWS else rows


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    max_lookup_rows: int,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table of at most `max_lookup_rows` unique keys, avoiding skew on hot keys.

    A small lookup is broadcast. For a large one, only the hot key entries are broadcast and the rest is shuffled.
    Adaptive query execution handles skew similarly, but not when the next step groups by the same key.
    If `rows` is a subset of a `source` that is cheaper to read, hot keys are detected from `source` instead.
    """
    return make_lookup_joiner(rows, key, max_lookup_rows, how, source)(lookup)


def make_lookup_joiner(
    rows: DataFrame,
    key: Sequence[str],
    max_lookup_rows: int,
    how: str = "inner",
    source: DataFrame | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies `join_lookup` to `rows` for any lookup, detecting hot keys only once."""
    hot_keys = (
        None
        if max_lookup_rows <= BROADCAST_ROWS
        else find_skewed_groups(rows if source is None else source, key)
    )

    def join(lookup: DataFrame) -> DataFrame:
        if hot_keys is None:
            return rows.join(
                broadcast_if_small(lookup, max_lookup_rows), list(key), how
            )
        (hot_rows, other_rows), (hot_lookup, _) = split_by_groups(
            rows, key, hot_keys
        ), split_by_groups(lookup, key, hot_keys)
        broadcast_joined = hot_rows.join(broadcast(hot_lookup), list(key), how)
        return broadcast_joined.unionByName(other_rows.join(lookup, list(key), how))

    return join


def join_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply `join_lookup` to a table with unique keys and unknown size, materialising and counting it first."""
    summary = materialize(summary)
    return join_lookup(rows, summary, key, summary.count(), how)


def split_by_bitmap_filter(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those whose integer `key` may be in `lookup` and definite misses.

    Only a bitmap of bounded size is broadcast. The more keys it holds, the more false positives the first
    DataFrame contains.
    """
    key_hash = xxhash64(col(key).cast("bigint"))
    word_index = pmod(shiftright(key_hash, 6), lit(BROADCAST_ROWS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == bitmap["_word"]) & (
        bit_mask.bitwiseAND(bitmap["_bits"]) != 0
    )
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def salt_keys(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: Sequence[str],
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both sides, bucketing a hot key's rows by a hash of `salt_by` and replicating its lookup entries.

    `sizes` holds each key and its `count` in `rows`; passing it avoids an extra scan of `rows`.
    """
    sizes = rows.groupBy(*key).count() if sizes is None else sizes
    hot_key_counts = (
        sizes.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), *key)
        .limit(SALT_LIMIT)
    )
    salts_per_key = least(ceil(col("count") / ROWS_PER_SALT), lit(SALT_LIMIT)).alias(
        "_salts"
    )
    hot_keys = broadcast(materialize(hot_key_counts.select(*key, salts_per_key)))
    num_salts = coalesce("_salts", lit(1))
    salted_rows = rows.join(hot_keys, list(key), "left").withColumn(
        "_salt", pmod(xxhash64(*salt_by), num_salts)
    )
    salted_lookup = lookup.join(hot_keys, list(key), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.drop("_salts"), salted_lookup.drop("_salts")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join that spreads the hot keys of `rows` across tasks; see `salt_keys`."""
    salted_rows, salted_lookup = salt_keys(rows, lookup, key, salt_by, sizes)
    return salted_rows.join(salted_lookup, [*key, "_salt"], how).drop("_salt")


def with_global_aggregates(
    rows: DataFrame, source: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add aggregates over all of `source` to every row, using one scalar subquery instead of a join."""
    summary = source.agg(
        struct(*(value.alias(name) for name, value in aggregates.items()))
    ).scalar()
    return rows.withColumn("_overall", summary).select(*rows.columns, "_overall.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_dimension(rows: DataFrame, key: str, id_column: str) -> DataFrame:
    """Assign each distinct non-null key a surrogate id, starting from 1 in ascending key order."""
    keys = rows.select(key).filter(col(key).isNotNull()).distinct()
    return with_row_numbers(keys, [key], id_column).withColumn(
        id_column, col(id_column).cast("int")
    )


def filter_max_per_group(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Keep every row that has its group's maximum value.

    Joining to the maxima leaves the rows in their partitions, whereas a rank would shuffle all ties to one task.
    """
    return join_summary(
        rows,
        rows.groupBy(*by).agg(F.max(value).alias(value)),
        [*by, value],
        "left_semi",
    )


def sample_entities(
    rows: DataFrame, by: Sequence[str], entity: str, count: int, seed: int = SEED
) -> DataFrame:
    """Deterministically sample `count` entities per group, regardless of their row counts, and keep all their rows."""
    sampled_entities = top_per_group(
        rows.select(*by, entity).distinct(), by, [random_sort_key(entity, seed)], count
    )
    return join_summary(rows, sampled_entities, [*by, entity], "left_semi")
