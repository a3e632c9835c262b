"""The two executor-side steps of a nearest neighbour join: routing rows to cells, and matching two blocks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from millrace.operators.matrices import (
    top_k_per_row,
    pack_rows,
    pieces,
    squared_distances,
    to_matrix,
    unpack_rows,
)

# Distances that are equal to nine decimal places are ties, broken by the smaller id.
RANK_PRECISION = 1e-9

MATCH_SCHEMA = (
    "search int, id bigint, neighbour_id array<bigint>, squared_distance array<double>"
)

# A router maps a batch to parallel arrays of row indices and destination cells.
Router = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

_ROUTING_BATCH_SIZE = 1024


def unpack_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Deserialise the packed `vector` column of routed rows into a float64 matrix."""
    return unpack_rows(rows["vector"]).astype(np.float64, copy=False)


def route_to_cells(points: DataFrame, router: Router) -> DataFrame:
    """Replicate each row for every `cell` that the router assigns it to, with its `vector` packed as bytes."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_pack_vector_column, batches):
            for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                sub_batch = batch.slice(start, _ROUTING_BATCH_SIZE)
                row_indices, cells = router(sub_batch)
                for chunk in pieces(
                    len(row_indices), sub_batch.nbytes // len(sub_batch) // 8
                ):
                    yield sub_batch.take(row_indices[chunk]).append_column(
                        "cell", pa.array(cells[chunk], pa.int64())
                    )

    schema_template = points.withColumns(
        {"vector": lit(b""), "cell": lit(0).cast("bigint")}
    )
    return points.mapInArrow(route_batches, schema_template.schema.toNullable())


def match(
    visitors: pa.Table, residents: pa.Table, count: int, shared_ids: bool = True
) -> pa.Table:
    """Find the `count` nearest candidates (`residents`) for each query (`visitors`), ordered by distance.

    Candidates beyond a query's `reach` are excluded. With `shared_ids`, a candidate with the query's id is a
    self-match and is excluded too. If the candidates have a `label` column, the matches' labels are also returned.
    """
    query_vectors = unpack_vectors(visitors)
    candidate_vectors = unpack_vectors(residents)
    max_distances = (
        visitors["reach"].to_numpy()
        if "reach" in visitors.column_names
        else np.full(len(query_vectors), np.inf)
    )
    exclusion_columns = ("id", "fold") if shared_ids else ("fold",)
    exclusion_keys = [
        (visitors[name].to_numpy(), residents[name].to_numpy())
        for name in exclusion_columns
    ]
    query_indices, candidate_indices = _select_candidate_pairs(
        query_vectors, candidate_vectors, exclusion_keys, max_distances, count
    )

    sq_distances = np.empty(len(query_indices))
    for chunk in pieces(len(query_indices), query_vectors.shape[1]):
        sq_distances[chunk] = np.square(
            query_vectors[query_indices[chunk]]
            - candidate_vectors[candidate_indices[chunk]]
        ).sum(axis=1)
    candidate_ids = residents["id"].to_numpy()[candidate_indices]
    top_k = top_k_per_row(
        query_indices,
        [np.rint(np.sqrt(sq_distances) / RANK_PRECISION), candidate_ids],
        count,
    )
    offsets = np.searchsorted(
        query_indices[top_k], np.arange(len(visitors) + 1)
    ).astype(np.int32)
    matches = (
        visitors.select(["search", "id"])
        .append_column(
            "neighbour_id", pa.ListArray.from_arrays(offsets, candidate_ids[top_k])
        )
        .append_column(
            "squared_distance", pa.ListArray.from_arrays(offsets, sq_distances[top_k])
        )
    )
    if "label" not in residents.column_names:
        return matches
    return matches.append_column(
        "label",
        pa.ListArray.from_arrays(
            offsets, residents["label"].to_numpy()[candidate_indices[top_k]]
        ),
    )


def merge_labels(matches: pa.Table, count: int) -> pa.Table:
    """Merge partial `match` results into the `labels` of each query's `count` nearest neighbours, nearest first."""
    matches = matches.sort_by([("search", "ascending"), ("id", "ascending")])
    search_ids = matches["search"].to_numpy()
    query_ids = matches["id"].to_numpy()
    is_group_start = np.append(
        True, (search_ids[1:] != search_ids[:-1]) | (query_ids[1:] != query_ids[:-1])
    )
    list_columns = [
        matches[name].combine_chunks()
        for name in ("neighbour_id", "squared_distance", "label")
    ]
    neighbour_ids, sq_distances, labels = (
        column.flatten().to_numpy() for column in list_columns
    )
    query_indices = (is_group_start.cumsum() - 1)[
        list_columns[0].value_parent_indices().to_numpy()
    ]
    top_k = top_k_per_row(
        query_indices,
        [np.rint(np.sqrt(sq_distances) / RANK_PRECISION), neighbour_ids],
        count,
    )
    offsets = np.searchsorted(
        query_indices[top_k], np.arange(is_group_start.sum() + 1)
    ).astype(np.int32)
    queries = matches.select(["search", "id"]).filter(is_group_start)
    return queries.append_column(
        "labels", pa.ListArray.from_arrays(offsets, labels[top_k])
    )


def match_batches(
    queries: pa.Table, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run `match` for a small set of queries against all candidates in `batches`, in chunks of bounded size.

    Query and candidate ids are unrelated, so equal ids are not treated as self-matches.
    """
    packed_queries = pa.Table.from_batches(
        map(_pack_vector_column, queries.combine_chunks().to_batches())
    )
    for batch in batches:
        for chunk in pieces(len(batch), len(batch["vector"][0])):
            yield from match(
                packed_queries,
                pa.table(_pack_vector_column(batch[chunk])),
                count,
                shared_ids=False,
            ).to_batches()


def _pack_vector_column(batch: pa.RecordBatch) -> pa.RecordBatch:
    if not pa.types.is_list(batch["vector"].type):
        return batch
    return batch.set_column(
        batch.column_names.index("vector"),
        "vector",
        pack_rows(to_matrix(batch["vector"])),
    )


def _select_candidate_pairs(
    query_vectors: np.ndarray,
    candidate_vectors: np.ndarray,
    exclusion_keys: list[tuple[np.ndarray, np.ndarray]],
    max_distances: np.ndarray,
    count: int,
) -> np.ndarray:
    """Select candidate pairs using a fast matrix product, with a margin that covers rounding error and all ties."""
    centroid = candidate_vectors.mean(axis=0)
    query_vectors = query_vectors - centroid
    candidate_vectors = candidate_vectors - centroid
    error_bound = 1e-12 * (
        np.square(query_vectors).sum(axis=1)
        + np.square(candidate_vectors).sum(axis=1).max()
    )
    kth = min(count, len(candidate_vectors)) - 1
    pairs = []
    for chunk in pieces(len(query_vectors), len(candidate_vectors)):
        sq_distances = squared_distances(query_vectors[chunk], candidate_vectors)
        for query_keys, candidate_keys in exclusion_keys:
            # Null folds are converted to NaN, which never compares equal, so they exclude nothing.
            np.putmask(sq_distances, query_keys[chunk, None] == candidate_keys, np.inf)
        kth_distance = (
            np.sqrt(
                np.abs(np.partition(sq_distances, kth)[:, kth]) + error_bound[chunk]
            )
            + 2 * RANK_PRECISION
        )
        threshold = (
            np.square(np.minimum(kth_distance, max_distances[chunk]))
            + error_bound[chunk]
        )
        query_indices, candidate_indices = np.divmod(
            np.flatnonzero(sq_distances < threshold[:, None]), len(candidate_vectors)
        )
        pairs.append([query_indices + chunk.start, candidate_indices])
    return np.hstack(pairs)
