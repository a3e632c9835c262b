"""SentencePiece encoding using a max-plus scan over chunks, and the corresponding decoding.

Normalised text is split into fixed-size chunks, possibly mid-word. Each chunk yields a transfer matrix of the best
scores from the pieces that may cross its left boundary to those that may cross its right boundary. The max-plus
product of a document's matrices determines the piece at every boundary, after which each chunk is backtraced
independently. This distributes very large documents across the cluster. Single-chunk texts have no boundaries to
resolve and are backtraced without a shuffle.

Token ids match the model's native encoder: exactly for BPE models, and up to tie-breaking for unigram models.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
)
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from millrace.execution import settle
from millrace.llm.batches import (
    SLICE_BYTES,
    slice_by_size,
    release_memory,
    batched_text_udf,
    slice_texts,
)
from millrace.llm.max_plus import best_exit_states
from millrace.llm.piece_lattice import PieceLattice

CHUNK_CHARS = 16_384
DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_MARKER = "▁"

# Encoding holds several copies of the text as four-byte code points, so use a smaller slice than the default.
_ENCODE_SLICE_BYTES = SLICE_BYTES // 4

_TRANSFER_SCHEMA = "struct<scores: array<double>, overhangs: array<int>>"


def load_lattice(model_path: str | None = None) -> PieceLattice:
    """Load a model file, by default `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory. Each task receives a copy."""
    return PieceLattice.from_model(
        Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
    )


def encode_documents(
    docs_df: DataFrame, lattice: PieceLattice, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and `round_trip` (whether the tokens decode to the original text).

    No BOS or EOS tokens are added. Null text is treated as empty and produces no tokens. Null or duplicate document
    ids and duplicate rows are allowed. Only `doc_id` and `text` are read.
    """
    if chunk_chars < lattice.longest:
        raise ValueError(
            f"A chunk must hold the longest piece, of {lattice.longest} characters."
        )
    texts_df = docs_df.select("doc_id", coalesce("text", lit("")).alias("text"))
    decoder = _Decoder.of(lattice)
    is_single_chunk = length("text") <= chunk_chars
    long_docs_df = _encode_in_chunks(
        texts_df.filter(~is_single_chunk).withColumn("text_sha256", sha2("text", 256)),
        lattice,
        chunk_chars,
    )
    round_trip_ok = sha2(decode_tokens("token_ids", lattice), 256) == col("text_sha256")
    chunked_df = long_docs_df.select(
        "doc_id", "token_ids", round_trip_ok.alias("round_trip")
    )

    def encode_batch(
        task_lattice: PieceLattice, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        ids = task_lattice.encode(
            [task_lattice.normalise(text) for text in batch["text"].to_pylist()]
        )
        round_trip_ok = pc.equal(decoder.decode(ids), batch["text"])
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "token_ids": ids, "round_trip": round_trip_ok}
        )

    encoded_df = _map_slices(
        texts_df.filter(is_single_chunk), lattice, encode_batch, chunked_df.schema
    ).union(chunked_df)
    if not len(lattice.byte_ids):
        encoded_df = encoded_df.withColumn(
            "token_ids", _collapse_unknown_tokens(col("token_ids"), lattice.unknown)
        )
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


def _collapse_unknown_tokens(ids: Column, unknown_id: int) -> Column:
    """Collapse consecutive unknown tokens into one, as SentencePiece does for models without byte fallback."""
    return F.filter(
        ids,
        lambda token_id, i: (token_id != unknown_id)
        | ~get(ids, i - 1).eqNullSafe(unknown_id),
    )


def _map_slices(
    df: DataFrame,
    lattice: PieceLattice,
    func: Callable[[PieceLattice, pa.RecordBatch], pa.RecordBatch],
    schema: StructType,
) -> DataFrame:
    """Apply `func` to batch slices bounded by `text` size, using a lattice copy whose caches are scoped to the task."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["text"], _ENCODE_SLICE_BYTES)
        )
        for result in map(partial(func, replace(lattice)), slices):
            release_memory()
            yield result
        release_memory()

    return df.mapInArrow(process_partition, schema.toNullable())


def _encode_in_chunks(
    texts: DataFrame, lattice: PieceLattice, chunk_chars: int
) -> DataFrame:
    doc_keys = ["id", "text_sha256"]
    split_fn = partial(_split_into_windows, lattice=lattice, size=chunk_chars)
    windows_udf = batched_text_udf(
        split_fn, "array<struct<chunk_no: int, window: string, left: int, right: int>>"
    )
    windows_df = texts.select(
        struct("doc_id").alias("id"), "text_sha256", inline(windows_udf("text"))
    )
    chunks_df = settle(
        windows_df.groupBy(*windows_df.columns).agg(
            count("*").cast("int").alias("copies")
        )
    )

    transfer = _make_transfer_udf(lattice)("window", "left", "right")
    matrices_df = chunks_df.select(
        *doc_keys, struct("chunk_no", transfer.alias("transfer")).alias("step")
    )
    chains_df = matrices_df.groupBy(*doc_keys).agg(
        sort_array(collect_list("step"))["transfer"].alias("chain")
    )
    boundaries_df = chains_df.select(*doc_keys, inline(_make_boundary_udf()("chain")))

    span_text = substr(
        "window", col("left") + col("skip") + 1, expr("right + overhang - left - skip")
    )
    spans_df = chunks_df.join(boundaries_df, [*doc_keys, "chunk_no"]).select(
        *doc_keys, "chunk_no", "copies", span_text.alias("text")
    )
    schema = spans_df.drop("text").withColumn("ids", array(lit(0))).schema
    chunk_tokens_df = _map_slices(spans_df, lattice, _backtrace, schema)
    ordered_ids = flatten(sort_array(collect_list(struct("chunk_no", "ids")))["ids"])
    doc_tokens_df = chunk_tokens_df.groupBy(*doc_keys, "copies").agg(
        ordered_ids.alias("token_ids")
    )
    exploded_df = doc_tokens_df.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded_df.select("id.doc_id", "text_sha256", "token_ids")


def _backtrace(lattice: PieceLattice, spans: pa.RecordBatch) -> pa.RecordBatch:
    return spans.drop_columns("text").append_column(
        "ids", lattice.encode(spans["text"].to_pylist())
    )


def _split_into_windows(texts: pa.Array, lattice: PieceLattice, size: int) -> pa.Array:
    def build_window(text: str, start: int) -> dict:
        window_start = max(0, start - lattice.longest)
        end = min(len(text), start + size)
        window_text = text[window_start : end + lattice.longest]
        return {
            "chunk_no": start // size,
            "window": window_text,
            "left": start - window_start,
            "right": end - window_start,
        }

    normalised = map(lattice.normalise, texts.to_pylist())
    return pa.array(
        [
            [build_window(text, start) for start in range(0, len(text) or 1, size)]
            for text in normalised
        ]
    )


def _make_transfer_udf(lattice: PieceLattice) -> Callable[..., Column]:
    def compute_transfers(
        windows: pa.Array, left_bounds: pa.Array, right_bounds: pa.Array
    ) -> pa.Array:
        transfers = map(
            cache(lattice.transfer),
            windows.to_pylist(),
            left_bounds.to_pylist(),
            right_bounds.to_pylist(),
        )
        return pa.array(
            [
                {"scores": matrix.ravel(), "overhangs": overhangs.astype(np.int32)}
                for matrix, overhangs in transfers
            ]
        )

    return arrow_udf(compute_transfers, _TRANSFER_SCHEMA)


def _make_boundary_udf() -> Callable[..., Column]:
    """Build a UDF that resolves chunk boundaries from a document's transfer matrices.

    `skip` counts a chunk's characters assigned to the previous chunk, and `overhang` those taken from the next.
    """
    bounds_type = pa.list_(
        pa.struct({"chunk_no": pa.int32(), "skip": pa.int32(), "overhang": pa.int32()})
    )

    def compute_bounds(chain: pa.StructArray) -> list[tuple[int, int, int]]:
        candidate_overhangs = [step["overhangs"].as_py() for step in chain]
        matrices = [
            step["scores"].values.to_numpy().reshape(-1, len(step["overhangs"]))
            for step in chain
        ]
        overhangs = [
            candidates[state]
            for candidates, state in zip(
                candidate_overhangs, best_exit_states(matrices), strict=True
            )
        ]
        return list(zip(range(len(chain)), [0, *overhangs], overhangs, strict=False))

    def resolve_boundaries(chains: pa.Array) -> pa.Array:
        return pa.array([compute_bounds(chain.values) for chain in chains], bounds_type)

    return arrow_udf(
        resolve_boundaries, "array<struct<chunk_no: int, skip: int, overhang: int>>"
    )


def decode_tokens(token_ids: Column | str, lattice: PieceLattice) -> Column:
    """Decode arrays of token ids into text.

    The result matches the original text up to the model's normalisation; a literal word marker decodes to a space.
    A null array returns null. Control ids and null ids are skipped, invalid UTF-8 is replaced with U+FFFD, and
    out-of-vocabulary ids decode as the unknown piece.
    """
    decoder = _Decoder.of(lattice)

    def decode(sequences: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(sequences).fill_null(0).to_numpy()
        texts = pa.concat_arrays(
            [
                decoder.decode(sequences[row_slice])
                for row_slice in slice_by_size(lengths, SLICE_BYTES // 2)
            ]
        )
        release_memory()
        return texts

    return arrow_udf(decode, "string")(token_ids)


@dataclass(frozen=True)
class _Decoder:
    """A lookup table from token id to bytes, plus the leading space added by the normaliser, if any."""

    surfaces: pa.Array
    unknown: int
    prefix: bytes

    @classmethod
    def of(cls, lattice: PieceLattice) -> Self:
        processor = SentencePieceProcessor(model_proto=lattice.model)

        def piece_to_bytes(piece_id: int) -> bytes:
            if processor.is_byte(piece_id):
                return bytes([int(processor.id_to_piece(piece_id).strip("<>"), 16)])
            if processor.is_control(piece_id) or processor.is_unknown(piece_id):
                return processor.decode([piece_id]).encode()
            return processor.id_to_piece(piece_id).replace(WORD_MARKER, " ").encode()

        prefix = b" " if processor.normalize("a").startswith(WORD_MARKER) else b""
        return cls(
            pa.array(map(piece_to_bytes, range(processor.get_piece_size()))),
            lattice.unknown,
            prefix,
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.flatten()
        offsets = pc.subtract(sequences.offsets, sequences.offsets[0])
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.surfaces))),
            ids,
            self.unknown,
        )
        piece_bytes = pa.ListArray.from_arrays(
            offsets,
            self.surfaces.take(valid_ids).fill_null(b""),
            mask=sequences.is_null(),
        )
        text_bytes = pc.binary_join(piece_bytes, b"").to_pylist()
        texts = (
            (
                None
                if data is None
                else data.removeprefix(self.prefix).decode(errors="replace")
            )
            for data in text_bytes
        )
        return pa.array(texts, pa.string())
