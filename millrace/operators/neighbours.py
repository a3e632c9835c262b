"""Nearest-neighbour joins by Euclidean distance.

The vector space is partitioned into cells. Examples are shuffled to the cell that contains them, and queries to every
cell they probe. Each cell is compared block by block with numpy, and only each block's top matches are emitted as rows.
"""

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    get,
    inline,
    lit,
    pmod,
    rint,
    sqrt,
    xxhash64,
)

from millrace.execution import create_local_dataframe, materialize, task_count
from millrace.operators.blocks import BLOCK_ROWS, compare_blocks
from millrace.operators.boxes import KDTree, fit_kd_tree
from millrace.operators.joins import broadcast_if_small
from millrace.operators.kmeans import (
    nearest_centre,
    fit_coarse_centres,
    fit_coarse_centres_local,
)
from millrace.operators.matching import (
    MATCH_SCHEMA,
    RANK_PRECISION,
    match,
    match_batches,
    merge_labels,
    route_to_cells,
    unpack_vectors,
)
from millrace.operators.matrices import pack_rows, squared_distances, to_matrix
from millrace.operators.ordering import top_per_group
from millrace.operators.projections import PROBES, HashTables, tune_hash_tables

# Target number of points per cell of an inverted file (IVF) index.
CELL_ROWS = 32

# Maximum sample size for LSH tuning, for both the queries and the examples used to derive projection directions.
TUNING_ROWS = 256

_FULL_BLOCKS_PER_TASK = 4

# Target number of replicated vectors per task, since a task buffers every copy it routes until it has sorted them.
TASK_COPIES = 2**16

_RESULT = (
    "search int, id bigint, place int, neighbour_id bigint, squared_distance double"
)

logger = logging.getLogger(__name__)


def nearest_neighbours(
    queries: DataFrame, examples: DataFrame, count: int, shared_ids: bool = True
) -> DataFrame:
    """Find the exact `count` nearest examples for each query, or all examples if there are fewer.

    Both inputs need a unique `id` and a finite `vector`; with `shared_ids`, a query never matches its own id. Two
    columns are optional: `search` numbers independent searches from 0, and rows with the same `fold` never match.

    Each query is first matched within its own cell, which gives an upper bound on the search radius. It then probes
    only the other cells within that radius. This prunes most cells in low dimensions, but may prune none for
    unstructured high-dimensional data, where `find_approximate_neighbours` is the better choice.

    Returns `search`, `id`, `place` (1-based rank), `neighbour_id` and `squared_distance`.
    """
    matches = _match_by_block(
        _with_defaults(queries),
        _with_defaults(examples),
        count,
        shared_ids,
        MATCH_SCHEMA,
    )
    return (
        create_local_dataframe(queries.sparkSession, [], _RESULT)
        if matches is None
        else _best(matches, count)
    )


def find_nearest_labels(
    queries: DataFrame, examples: DataFrame, count: int
) -> DataFrame:
    """Like `nearest_neighbours`, but collect the examples' one-byte `label`s without creating a row per neighbour.

    Returns `search`, `id` and the neighbours' `labels`, nearest first. Queries with no neighbours are omitted.
    """
    spark = queries.sparkSession
    schema = "search int, id bigint, labels array<tinyint>"
    labelled = _with_defaults(examples, "tinyint(label) AS label")
    matches = _match_by_block(
        _with_defaults(queries),
        labelled,
        count,
        True,
        f"{MATCH_SCHEMA}, label array<tinyint>",
    )
    if matches is None:
        return create_local_dataframe(spark, [], schema)
    num_buckets = 2 + queries.count() // BLOCK_ROWS
    bucketed = matches.filter("size(label) > 0").withColumn(
        "part", pmod(xxhash64("search", "id"), lit(num_buckets))
    )
    groups = bucketed.repartition(task_count(spark, num_buckets, 1), "part").groupBy(
        "part"
    )
    return groups.applyInArrow(lambda bucket: merge_labels(bucket, count), schema)


def _match_by_block(
    queries: DataFrame, examples: DataFrame, count: int, shared_ids: bool, schema: str
) -> DataFrame | None:
    """Run `match` on every block within each query's search radius. Return None if there are no examples."""
    spark = queries.sparkSession
    examples = materialize(_limit_duplicate_vectors(examples, count))
    size, num_searches, dimensions = examples.selectExpr(
        "count(*)", "max(search) + 1", "max(size(vector))"
    ).first()
    if not size:
        return None

    # Queries probe more cells in higher dimensions, so use larger cells to limit the fan-out.
    cell_rows = max(
        32 * count,
        min(
            4 * dimensions**2,
            4 * BLOCK_ROWS,
            size // spark.sparkContext.defaultParallelism,
        ),
    )
    kd_tree = fit_kd_tree(examples, size, num_searches, dimensions, cell_rows)
    routed_examples = route_to_cells(examples, partial(_route_to_own_box, kd_tree))
    block_rows = max(BLOCK_ROWS, 3 * cell_rows)

    routed_queries = route_to_cells(
        queries.filter(col("search") < num_searches),
        partial(_route_to_own_box, kd_tree),
    )
    own_cell_schema = f"{schema}, fold int, vector binary, right_block bigint"
    compare = partial(match, count=count, shared_ids=shared_ids)
    own_cell_matches = materialize(
        compare_blocks(
            routed_queries,
            routed_examples,
            partial(_match_in_own_cell, compare),
            own_cell_schema,
            block_rows,
        )
    )

    routed_queries = route_to_cells(
        _with_search_radius(own_cell_matches, count),
        partial(_route_to_other_boxes, kd_tree),
    )
    other_cell_matches = compare_blocks(
        routed_queries, routed_examples, compare, schema, block_rows
    )
    return own_cell_matches.select(other_cell_matches.columns).union(other_cell_matches)


def find_approximate_neighbours(
    points: DataFrame, count: int, num_probes: int | None = None
) -> DataFrame:
    """Find `count` approximate neighbours for each `id` and `vector` with a two-level inverted file (IVF) index.

    Cells hold about `CELL_ROWS` points regardless of input size, so their centres are stored in a DataFrame. The cells
    are grouped into about sqrt(number of cells) regions, and only the region centres are sent to the tasks. Each point
    finds its `num_probes` nearest cells within a few regions and searches those; by default, `num_probes` grows
    logarithmically with the input size. Points with too few candidates fall back to exact search. Distances are always
    exact. The result has the same schema as `nearest_neighbours`.
    """
    points = materialize(_with_defaults(points))
    examples = materialize(_limit_duplicate_vectors(points, count))
    size = examples.count()
    if not size:
        return create_local_dataframe(points.sparkSession, [], _RESULT)

    region_centres = fit_coarse_centres(
        examples, size, math.ceil(math.sqrt(size / CELL_ROWS))
    )
    num_probes = num_probes or math.ceil(math.log2(size + 1))
    num_points = points.count()
    num_region_probes = math.ceil(math.sqrt(2 * num_probes))
    region_queries = route_to_cells(
        _repartition_for_fanout(points, num_points * num_region_probes),
        partial(_route_to_nearest_cells, region_centres, num_region_probes),
    )
    # Unlike cell blocks, these blocks are full, and each row expands to `num_probes` rows that the task must sort.
    cell_centres = _fit_cell_centres(examples, region_centres)
    compare = partial(match, count=num_probes)
    centre_matches = compare_blocks(
        region_queries,
        cell_centres,
        compare,
        MATCH_SCHEMA,
        pairs_per_task=_FULL_BLOCKS_PER_TASK,
    )
    probed_cells = materialize(
        _best(centre_matches, num_probes).selectExpr(
            "id", "place", "neighbour_id AS cell"
        )
    )
    routed_queries = _repartition_for_fanout(
        _pack_vectors(points), num_points * num_probes
    ).join(_repartition_for_fanout(probed_cells, num_points * num_probes), "id")
    routed_examples = _pack_vectors(examples).join(
        probed_cells.filter("place = 1"), "id"
    )
    matches = materialize(
        _best(
            compare_blocks(
                routed_queries,
                routed_examples,
                partial(match, count=count),
                MATCH_SCHEMA,
            ),
            count,
        )
    )

    fallback_queries = points.join(
        matches.filter(col("place") == count), "id", "left_anti"
    )
    if fallback_queries.isEmpty():
        return matches
    return nearest_neighbours(fallback_queries, examples, count).unionByName(
        matches.join(fallback_queries, "id", "left_anti")
    )


def find_lsh_neighbours(
    queries: DataFrame, examples: DataFrame, count: int, recall: float = 0.97
) -> DataFrame:
    """Find `count` approximate neighbours for each query with multi-probe LSH. Query and example ids are unrelated.

    Each example is routed to its bucket in every hash table, and each query to the few buckets most likely to contain
    its neighbours. Skewed buckets are split into blocks. The number of tables is tuned to reach the target `recall` on
    a bounded sample of the queries, whose exact neighbours are computed in one scan of the examples. Queries with too
    few candidates fall back to exact search. Distances are always exact, and the result has the same schema as
    `nearest_neighbours`.
    """
    queries = materialize(_with_defaults(queries.select("id", "vector")))
    examples = materialize(
        _limit_duplicate_vectors(_with_defaults(examples.select("id", "vector")), count)
    )
    size = examples.count()
    if not size or queries.isEmpty():
        return create_local_dataframe(queries.sparkSession, [], _RESULT)

    tables = _fit_hash_tables(queries, examples, size, count, recall)
    compare = partial(match, count=count, shared_ids=False)
    routed_queries = route_to_cells(
        _repartition_for_fanout(
            queries, queries.count() * len(tables.offsets) * PROBES
        ),
        tables.visits,
    )
    routed_examples = route_to_cells(
        _repartition_for_fanout(examples, size * len(tables.offsets)), tables.homes
    )
    matches = materialize(
        _best(
            compare_blocks(routed_queries, routed_examples, compare, MATCH_SCHEMA),
            count,
            has_repeats=True,
        )
    )
    fallback_queries = queries.join(
        matches.filter(col("place") == min(count, size)), "id", "left_anti"
    )
    if fallback_queries.isEmpty():
        return matches
    exact_matches = nearest_neighbours(
        fallback_queries, examples, count, shared_ids=False
    )
    return exact_matches.unionByName(matches.join(fallback_queries, "id", "left_anti"))


def _fit_hash_tables(
    queries: DataFrame, examples: DataFrame, size: int, count: int, recall: float
) -> HashTables:
    query_sample, example_sample = (
        df.orderBy(xxhash64("id")).limit(TUNING_ROWS).toArrow()
        for df in (queries, examples)
    )
    query_sample = query_sample.sort_by("id")
    search = partial(match_batches, query_sample, count)
    exact_matches = _best(examples.mapInArrow(search, MATCH_SCHEMA), count).selectExpr(
        "id AS asker", "neighbour_id AS id"
    )
    ground_truth = (
        examples.join(broadcast_if_small(exact_matches, TUNING_ROWS * count), "id")
        .select("asker", "vector")
        .toArrow()
    )
    query_indices = np.searchsorted(
        query_sample["id"].to_numpy(), ground_truth["asker"].to_numpy()
    )
    vectors = (
        to_matrix(table["vector"]).astype(np.float64)
        for table in (example_sample, query_sample, ground_truth)
    )
    tables, achieved_recall = tune_hash_tables(*vectors, query_indices, size, recall)
    logger.info(
        "%d hash tables of %d bits find %.3f of the sampled neighbours.",
        *tables.offsets.shape,
        achieved_recall,
    )
    return tables


def _fit_cell_centres(examples: DataFrame, region_centres: np.ndarray) -> DataFrame:
    """Fit the cell centres for each region. Large regions are hashed into blocks that each fit some of the centres."""
    assignments = materialize(
        route_to_cells(examples, partial(_route_to_nearest_cells, region_centres, 1))
    )
    block_counts = assignments.groupBy("cell").agg(
        ceil(F.count("*") / BLOCK_ROWS).alias("blocks")
    )
    with_block_counts = assignments.join(
        broadcast_if_small(block_counts, len(region_centres)), "cell"
    )

    def fit_block_centres(block: pa.Table) -> pa.Table:
        centres = fit_coarse_centres_local(
            unpack_vectors(block.sort_by("draw")), math.ceil(len(block) / CELL_ROWS)
        )
        return pa.table(
            {
                "cell": block["cell"][: len(centres)],
                "vector": pack_rows(centres.astype(np.float32)),
            }
        )

    groups = with_block_counts.withColumn("draw", xxhash64("id")).groupBy(
        "cell", pmod("draw", "blocks")
    )
    centres = groups.applyInArrow(fit_block_centres, "cell bigint, vector binary")
    return materialize(
        centres.selectExpr(
            "*", "xxhash64(vector) AS id", "int(NULL) AS fold"
        ).distinct()
    )


def _repartition_for_fanout(rows: DataFrame, copies: int) -> DataFrame:
    """Repartition by `id` if the rows are about to fan out into more `copies` than one task should produce."""
    num_tasks = math.ceil(copies / TASK_COPIES)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(num_tasks, num_cores), "id") if num_tasks > 1 else rows


def _pack_vectors(points: DataFrame) -> DataFrame:
    return route_to_cells(
        points, lambda rows: (np.arange(len(rows)), np.zeros(len(rows)))
    ).drop("cell")


def assign_spatial_groups(points: DataFrame, size: int, count: int) -> DataFrame:
    """Assign each `id` of `size` points to one of about `count` compact `group`s, splitting large ones by hash."""
    centres = fit_coarse_centres(points, size, count)
    assignments = materialize(
        points.select("id", nearest_centre("vector", centres)["centre"].alias("centre"))
    )
    split_counts = assignments.groupBy("centre").agg(
        ceil(F.count("*") / (2 * size / count)).alias("parts")
    )
    group = pmod(xxhash64("id"), "parts") * len(centres) + col("centre")
    return assignments.join(
        broadcast_if_small(split_counts, len(centres)), "centre"
    ).select("id", group.alias("group"))


def build_knn_graph(
    points: DataFrame, count: int, approximate: bool = False
) -> DataFrame:
    """Build a graph that connects each point to its `count` nearest neighbours; see `symmetrise_edges`."""
    neighbours = (
        find_approximate_neighbours(points, count)
        if approximate
        else nearest_neighbours(points, points, count)
    )
    return symmetrise_edges(neighbours)


def symmetrise_edges(neighbours: DataFrame) -> DataFrame:
    """Return each neighbour pair as an edge in both directions, with `weight` 1 if it is mutual and 0.5 otherwise."""
    return (
        neighbours.selectExpr(
            "stack(2, id, neighbour_id, neighbour_id, id) AS (src_id, dst_id)",
            "squared_distance",
        )
        .groupBy("src_id", "dst_id")
        .agg(
            sqrt(F.min("squared_distance")).alias("distance"),
            (F.count("*") / 2).alias("weight"),
        )
    )


def _with_defaults(points: DataFrame, *extra_exprs: str) -> DataFrame:
    search = "search" if "search" in points.columns else "0"
    fold = "fold" if "fold" in points.columns else "NULL"
    return points.selectExpr(
        f"int({search}) AS search",
        "bigint(id) AS id",
        f"int({fold}) AS fold",
        "vector",
        *extra_exprs,
    )


def _limit_duplicate_vectors(examples: DataFrame, count: int) -> DataFrame:
    """Keep the `count + 1` lowest ids for each vector. Ties go to the lower id, so other duplicates can never match."""
    # Put the hash before the vector so that the sort rarely has to compare long vectors.
    dedup_keys = ["search", "fold", xxhash64("vector"), "vector"]
    return top_per_group(examples, dedup_keys, ["id"], count + 1).drop("place")


def _with_search_radius(own_cell_matches: DataFrame, count: int) -> DataFrame:
    """Set each query's radius from its `count`-th match in one block of its own cell, or to infinity if it has fewer."""
    kth_distance = sqrt(get("squared_distance", count - 1))
    radius = coalesce(kth_distance * (1 + 1e-12) + 2 * RANK_PRECISION, lit(math.inf))
    return own_cell_matches.filter("right_block = 0").select(
        "search", "id", "fold", "vector", radius.alias("reach")
    )


def _best(block_matches: DataFrame, count: int, has_repeats: bool = False) -> DataFrame:
    matches = block_matches.select(
        "search", "id", inline(arrays_zip("neighbour_id", "squared_distance"))
    )
    if has_repeats:
        matches = matches.repartition("id").dropDuplicates(
            ["search", "id", "neighbour_id"]
        )
    order = [rint(sqrt("squared_distance") / RANK_PRECISION), "neighbour_id"]
    top_matches = top_per_group(matches, ["id", "search"], order, count)
    return top_matches.select(
        "search", "id", "place", "neighbour_id", "squared_distance"
    )


def _match_in_own_cell(
    compare: partial, visitors: pa.Table, residents: pa.Table
) -> pa.Table:
    """Match queries (`visitors`) to examples (`residents`), keeping the query columns needed to probe other cells."""
    matches = compare(visitors, residents)
    for name in ("fold", "vector", "right_block"):
        matches = matches.append_column(name, visitors[name])
    return matches


def _route_to_own_box(
    boxes: KDTree, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(rows)), boxes.cell_of(
        rows["search"].to_numpy(), unpack_vectors(rows)
    )


def _route_to_other_boxes(
    boxes: KDTree, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    search_ids = rows["search"].to_numpy()
    points = unpack_vectors(rows)
    row_indices, cells = boxes.cells_within(
        search_ids, points, rows["reach"].to_numpy()
    )
    is_other_cell = cells != boxes.cell_of(search_ids, points)[row_indices]
    return row_indices[is_other_cell], cells[is_other_cell]


def _route_to_nearest_cells(
    centres: np.ndarray, count: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    nearest = squared_distances(unpack_vectors(rows), centres).argsort(axis=1)[
        :, :count
    ]
    return np.repeat(np.arange(len(rows)), nearest.shape[1]), nearest.ravel()
