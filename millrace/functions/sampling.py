"""Deterministic sampling. Ids are hashed instead of using an RNG, so retries and row order do not affect results."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, pmod, xxhash64

from millrace.functions.columns import ColumnOrName, as_column

SEED = 42


def random_sort_key(id_col: ColumnOrName, seed: int = SEED) -> Column:
    """Return a pseudo-random sort key that other systems can reproduce: the MD5 digest of `seed:id`."""
    return md5(concat(lit(f"{seed}:"), as_column(id_col).cast("string")))


def assign_fold(*id_cols: ColumnOrName, folds: int, seed: int = SEED) -> Column:
    """Assign each id to one of `folds` folds, numbered from 0."""
    return pmod(xxhash64(lit(f"fold:{seed}"), *id_cols), lit(folds)).cast("int")


def is_sampled(*id_cols: ColumnOrName, share: float, seed: int = SEED) -> Column:
    """Return true for approximately the fraction `share` of ids, independently of fold assignment."""
    num_buckets = 2**40
    return pmod(xxhash64(lit(f"hold:{seed}"), *id_cols), lit(num_buckets)) < int(
        share * num_buckets
    )
