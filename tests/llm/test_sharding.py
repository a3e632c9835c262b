import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import octet_length, zeroifnull

from millrace.llm.queries import document_shards
from millrace.llm.sharding import ADDRESS_BITS, hash_address, shard_rows
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import assert_same_rows, list_part_files, sql_to_pandas


def reference_extendible_hashing(rows, max_bytes, prefix=""):
    """Assign (id, address, bytes) rows to shards using textbook extendible hashing."""
    if len(rows) <= 1 or sum(size for *_, size in rows) <= max_bytes:
        return [(doc_id, f"s{prefix}") for doc_id, *_ in rows]
    buckets = {
        bit: [row for row in rows if f"{row[1]:0{ADDRESS_BITS}b}"[len(prefix)] == bit]
        for bit in "01"
    }
    return [
        assignment
        for bit, bucket in buckets.items()
        for assignment in reference_extendible_hashing(bucket, max_bytes, prefix + bit)
    ]


def test_splits_only_oversized_buckets(spark):
    sizes = [40] * 300 + [900] * 25 + [5_000_000, 0]
    docs_df = documents(
        spark,
        [
            *((doc_id, "é" * (size // 2)) for doc_id, size in enumerate(sizes)),
            (None, None),
        ],
    )
    hashed_rows = docs_df.select(
        "doc_id", hash_address("doc_id"), zeroifnull(octet_length("text"))
    ).collect()
    sharding = shard_rows(docs_df, max_bytes=1000)
    assert_same_rows(
        sharding.rows.select("doc_id", "shard"),
        reference_extendible_hashing(hashed_rows, 1000),
    )
    directory_pdf = sharding.directory.toPandas()
    assert directory_pdf.depth.nunique() > 3 and directory_pdf.n_rows.sum() == len(
        hashed_rows
    )
    assert directory_pdf[directory_pdf.n_bytes > 1000].n_rows.tolist() == [1]


def test_hot_keys_and_duplicate_rows_respect_shard_size_limit(spark):
    rows = (
        [(7, "same")] * 200
        + [(None, f"{i:04}") for i in range(200)]
        + [(8, "ab"), (8, "cd")]
    )
    docs_df = with_clashing_columns(
        documents(spark, rows), "shard", "address", "depth", "slot", "crowded"
    )
    sharded_df = shard_rows(docs_df, max_bytes=100).rows
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)
    sharded_pdf = sharded_df.toPandas()
    assert sorted(sharded_pdf.text) == sorted(text for _, text in rows) and set(
        sharded_pdf.depth
    ) == {"own depth"}
    assert sharded_pdf.text.str.len().groupby(sharded_pdf.shard).sum().max() <= 100
    assert sharded_pdf[sharded_pdf.doc_id == 8].shard.nunique() == 1


def test_empty_input_has_no_shards_and_overwrite_is_rejected(spark, tmp_path):
    sharding = shard_rows(documents(spark, []))
    saved = sharding.write(str(tmp_path))
    assert saved.rows.count() == saved.directory.count() == 0
    with pytest.raises(AnalysisException):
        sharding.write(str(tmp_path))


def test_job_writes_one_file_per_shard(spark, medium_dir, tmp_path):
    sharded_pdf = document_shards(
        spark, medium_dir, str(tmp_path), max_bytes=160_000
    ).toPandas()
    assert sorted(sharded_pdf.doc_id) == sorted(
        sql_to_pandas(medium_dir, "FROM documents").doc_id
    )
    assert sharded_pdf.groupby("shard").n_bytes.sum().max() <= 160_000
    assert len(list_part_files(tmp_path / "rows")) == sharded_pdf.shard.nunique() > 16
