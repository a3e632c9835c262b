"""Sharding by extendible hashing.

A row's address is the hash of its key, and a bucket is the set of addresses with a given bit prefix. A bucket is
split on the next bit only if it exceeds the byte limit. The leaf buckets are the shards, and the directory lists
their prefixes. When the table grows, shards that remain within the limit keep their rows and names.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from millrace.execution import settle
from millrace.llm.tables import temp_column_name
from millrace.operators.joins import broadcast_if_small, union_all

SHARD_BYTES = 32 << 20
ADDRESS_BITS = 62

# Extra prefix bits examined per pass, beyond the depth that uniformly distributed bytes would require.
_SPARE_BITS = 3


@dataclass(frozen=True)
class Sharding:
    """The result of `shard_rows`.

    Attributes:
        rows: the input with a `shard` column, replacing any existing column of that name.
        directory: one row per shard with `shard`, `depth`, `prefix`, `n_rows` and `n_bytes`. The shard name is `s`
            followed by the prefix bits. Empty buckets are omitted.
    """

    rows: DataFrame
    directory: DataFrame

    def write(self, folder: str) -> "Sharding":
        """Write `rows` (one Parquet file per shard) and `directory` to a new folder, and read both back."""
        self.rows.repartition("shard").write.partitionBy("shard").parquet(
            f"{folder}/rows"
        )
        self.directory.write.parquet(f"{folder}/directory")
        spark = self.rows.sparkSession
        return Sharding(
            spark.read.schema(self.rows.schema).parquet(f"{folder}/rows"),
            spark.read.schema(self.directory.schema).parquet(f"{folder}/directory"),
        )


def hash_address(*key_cols: Column | str) -> Column:
    """Hash the key columns to a non-negative address of `ADDRESS_BITS` bits."""
    return shiftrightunsigned(xxhash64(*key_cols), 64 - ADDRESS_BITS)


def shard_rows(
    df: DataFrame,
    key_col: str = "doc_id",
    payload_col: str = "text",
    max_bytes: int = SHARD_BYTES,
) -> Sharding:
    """Assign each row to a shard whose `payload_col` values total at most `max_bytes` bytes.

    Rows with the same key, including null, go to the same shard. If they exceed the limit together, as with a hot key
    or many duplicate rows, they are salted across all shards instead. Null payloads count as zero bytes. A single
    oversized row gets its own shard, the only case in which a shard can exceed the limit. An empty input produces an
    empty directory.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    address_col = temp_column_name(df, "address")
    size = coalesce(octet_length(payload_col), lit(0)).cast("bigint")
    hashed_df = _salt_hot_keys(
        df.withColumn(address_col, hash_address(key_col)), address_col, size, max_bytes
    )
    sizes_df = hashed_df.select(
        col(address_col).alias("address"), size.alias("n_bytes")
    )
    directory_df = _build_directory(settle(sizes_df), max_bytes)
    return Sharding(
        _assign_shard_ids(hashed_df, address_col, directory_df), directory_df
    )


def _salt_hot_keys(
    df: DataFrame, address_col: str, size: Column, max_bytes: int
) -> DataFrame:
    """Salt rows that share an address and together exceed `max_bytes`, since no bucket split can separate them."""
    key_stats_df = df.groupBy(address_col).agg(
        ((F.sum(size) > max_bytes) & (count("*") > 1)).alias("crowded")
    )
    hot_keys_df = settle(key_stats_df.filter("crowded").select(address_col))
    n_hot_keys = hot_keys_df.count()
    if not n_hot_keys:
        return df
    hot_keys_df = broadcast_if_small(hot_keys_df, n_hot_keys)
    hot_rows_df = df.join(hot_keys_df, address_col, "left_semi")
    salted_df = settle(
        hot_rows_df.withColumn(
            address_col, hash_address(address_col, monotonically_increasing_id())
        )
    )
    return df.join(hot_keys_df, address_col, "left_anti").unionByName(salted_df)


def _build_directory(sizes_df: DataFrame, max_bytes: int) -> DataFrame:
    """Split oversized buckets until all fit. Each pass aggregates several depths, within oversized buckets only."""
    leaf_dfs = []
    min_depth = 0
    largest_bytes = sizes_df.agg(F.sum("n_bytes")).first()[0] or 0
    while True:
        max_depth = min(
            ADDRESS_BITS,
            min_depth
            + math.ceil(math.log2(max(1, largest_bytes / max_bytes)))
            + _SPARE_BITS,
        )
        buckets_df = settle(
            _candidate_buckets(sizes_df, min_depth, max_depth, max_bytes)
        )
        leaf_dfs.append(buckets_df.filter(~_must_split(max_bytes)))
        oversized_df = buckets_df.filter(
            _must_split(max_bytes) & (col("depth") == max_depth)
        )
        n_oversized, largest_bytes = oversized_df.agg(
            count("*"), F.max("n_bytes")
        ).first()
        if not n_oversized:
            shard_name = concat(lit("s"), lpad(F.bin("prefix"), col("depth"), "0"))
            return union_all(leaf_dfs).select(
                shard_name.alias("shard"), "depth", "prefix", "n_rows", "n_bytes"
            )
        matches_prefix = shiftright("address", ADDRESS_BITS - max_depth) == col(
            "prefix"
        )
        sizes_df = sizes_df.join(
            broadcast_if_small(oversized_df.select("prefix"), n_oversized),
            matches_prefix,
            "left_semi",
        )
        min_depth = max_depth + 1


def _must_split(max_bytes: int) -> Column:
    return (
        (col("n_bytes") > max_bytes)
        & (col("n_rows") > 1)
        & (col("depth") < ADDRESS_BITS)
    )


def _candidate_buckets(
    sizes_df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Aggregate bucket sizes over a range of depths, keeping the root and buckets whose parent must be split."""
    agg_exprs = F.sum("n_rows").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
    cell = shiftright("address", ADDRESS_BITS - max_depth).alias("cell")
    cells_df = sizes_df.withColumn("n_rows", lit(1)).groupBy(cell).agg(*agg_exprs)
    levels_df = cells_df.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    buckets_df = levels_df.groupBy(
        "depth", expr(f"shiftright(cell, {max_depth} - depth)").alias("prefix")
    ).agg(*agg_exprs)
    grouped_by_parent = buckets_df.groupBy(
        (col("depth") - 1).alias("depth"), shiftright("prefix", 1)
    )
    parents_df = grouped_by_parent.agg(
        *agg_exprs, collect_list(struct(*buckets_df.columns)).alias("halves")
    )
    return parents_df.filter(_must_split(max_bytes) | (col("depth") < 0)).select(
        inline("halves")
    )


def _assign_shard_ids(
    df: DataFrame, address_col: str, directory_df: DataFrame
) -> DataFrame:
    """Replace each address with its shard name by joining on the leading bits.

    The index has two to four slots per shard. Shallow buckets span several slots, while the rare deeper ones share
    a slot, so a single deep split does not double the index size.
    """
    n_shards = directory_df.count()
    slot_shift = ADDRESS_BITS - n_shards.bit_length() - 1
    min_address = expr(f"shiftleft(prefix, {ADDRESS_BITS} - depth)")
    max_address = expr(f"shiftleft(prefix + 1, {ADDRESS_BITS} - depth) - 1")
    slots = explode(
        sequence(
            shiftright(min_address, slot_shift), shiftright(max_address, slot_shift)
        )
    )
    index_df = directory_df.select(
        "shard",
        min_address.alias("first"),
        max_address.alias("last"),
        slots.alias("slot"),
    )
    entry_col = temp_column_name(df, "entry")
    entry = col(entry_col)
    address = col(address_col)
    join_condition = (
        shiftright(address, slot_shift) == entry["slot"]
    ) & address.between(entry["first"], entry["last"])
    joined_df = df.join(
        broadcast_if_small(index_df.select(struct("*").alias(entry_col)), 5 * n_shards),
        join_condition,
    )
    return joined_df.withColumn("shard", entry["shard"]).drop(address_col, entry_col)
