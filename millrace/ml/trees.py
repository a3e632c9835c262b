"""Decision trees with exact thresholds, where MLlib only tries the borders of a few bins. Labels count from 0.

The nodes are a table, and rows carry their node from level to level, so a tree may grow with the data. A node is named
by the way to it from the root: a 0 for each step to the values above a threshold, and a 1 for each to the others.
Rows list only their non-zero values; the zeros follow from a node's totals. A node that has become small leaves the
levels, and one task grows all that lies below it; see `subtrees`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    col,
    concat,
    concat_ws,
    conv,
    count_if,
    create_map,
    explode,
    expr,
    get,
    lit,
    map_filter,
    map_from_arrays,
    struct,
    zeroifnull,
)

from millrace.execution import (
    create_local_dataframe,
    materialize,
    only_last_checkpoint,
    materialize_iteration,
    settle,
    ensure_min_partitions,
    task_count,
)
from millrace.functions.columns import array_literal
from millrace.ml.subtrees import SPLITS_DDL, TIE_TOLERANCE, TreeParams
from millrace.operators.joins import BROADCAST_ROWS, join_lookup, union_all
from millrace.operators.ordering import with_window_columns

# A task finishes a node of up to this many values, zeros included, and of up to this share of all rows.
SUBTREE_VALUES = 2**23
SUBTREE_SHARE = 1 / 8

# The impurity of a set of rows in SQL, given the share of each class in it. The logarithm of 0 is null.
CRITERIA = {
    "gini": lambda shares: " + ".join(f"{p} * (1 - {p})" for p in shares),
    "entropy": lambda shares: " + ".join(f"nvl(-{p} * log2({p}), 0)" for p in shares),
    "misclass": lambda shares: f"1 - greatest({', '.join(shares)})",
}

# Rows that descend a tree which is small enough to broadcast are saved after this many levels.
_LEVELS_PER_SAVE = 16


class Tree(NamedTuple):
    """The `size` nodes, and the depth of the deepest.

    They have `node`, `tree_depth`, `row_count`, the `predicted` label and its share `purity`, and unless they are
    leaves a `feature_no`, its name `feature`, and a `threshold`.
    """

    nodes: DataFrame
    size: int
    depth: int


def best_splits(
    rows: DataFrame, features: Sequence[str], label: str, classes: int = 2
) -> DataFrame:
    """Give each non-constant feature's best threshold under every criterion; the lowest wins a tie."""
    examples = _build_root_examples(rows, _values(features), label)
    splits = _list_candidate_splits(
        examples, _root(examples, classes), 1, examples.count(), classes
    )
    scores = create_map(
        *(part for name in CRITERIA for part in (lit(name), _impurity(name, classes)))
    )
    scored = splits.select("*", explode(scores).alias("criterion", "impurity"))
    best = _select_best_splits(
        scored, ["feature_no", "criterion"], len(features) * len(CRITERIA)
    )
    feature = lit(list(features))[col("feature_no")]
    return best.select(
        feature.alias("feature"),
        "criterion",
        "threshold",
        "impurity",
        "rows_below",
        "rows_above",
    )


@only_last_checkpoint()
def grow_tree(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    criterion: str = "gini",
    max_depth: int | None = 10,
    leaf_rows: int = 2,
    leaf_purity: float = 0.99,
    classes: int = 2,
    packed_in: str | None = None,
    features_per_split: int | None = None,
) -> Tree:
    """Grow a tree with one pass per level over the distinct rows that have not reached a leaf.

    A node stays a leaf at `max_depth`, with at most `leaf_rows` rows, with at least `leaf_purity`, or when no
    feature varies in it. Ties between splits go to the earlier feature, then to the lower threshold. The features
    are columns, or the elements of the array column `packed_in`. With `features_per_split`, each node considers only
    that many of them, drawn by a hash of its name.
    """
    examples = _build_root_examples(rows, _values(features, packed_in), label)
    has_gaps = "exists(map_values(values), value -> value IS NULL OR isnan(value))"
    distinct_rows, size, gaps = examples.selectExpr(
        "count(*)", "nvl(sum(count), 0)", f"count_if({has_gaps})"
    ).first()
    small = min(SUBTREE_VALUES // len(features), int(size * SUBTREE_SHARE))
    if gaps or features_per_split is not None:
        small = 0
    rules = TreeParams(criterion, max_depth, leaf_rows, leaf_purity, classes)
    grows = (col("row_count") > leaf_rows) & (col("purity") < leaf_purity)
    is_small = col("row_count") <= small
    level = root = _with_node_stats(_root(examples, classes))
    splits = [create_local_dataframe(rows.sparkSession, [], SPLITS_DDL)]
    set_aside = []
    depth = 0
    while depth != max_depth:
        width, small_nodes = (
            level.filter(grows).agg(count_if(~is_small), count_if(is_small)).first()
        )
        if not width + small_nodes:
            break
        sizes = level.filter(grows).select("node", "row_count")
        growing = level.filter(grows & ~is_small)
        placed = materialize(
            join_lookup(examples, sizes, ["node"], width + small_nodes)
        )
        if small_nodes:
            set_aside.append(placed.filter(is_small))
        if not width:
            break
        examples = placed.filter(~is_small).drop("row_count")
        offered = _with_sampled_features(
            examples, growing, width, len(features), features_per_split
        )
        scored = _list_candidate_splits(offered, growing, width, distinct_rows, classes)
        best = _select_best_splits(
            scored.withColumn("impurity", _impurity(criterion, classes)),
            ["node"],
            width,
        )
        splits.append(materialize_iteration(best.select(*splits[0].columns)))
        level = _build_child_nodes(splits[-1])
        depth = depth + 1
        examples = _route_to_children(
            examples, splits[-1].drop("below", "above"), width, _sparse_feature_value()
        )
    if set_aside:
        splits.append(
            _grow_subtrees(
                union_all(set_aside),
                rules,
                task_count(rows.sparkSession, size // small, 1),
            )
        )
    made = union_all(splits)
    nodes = (
        root.unionByName(_build_child_nodes(made))
        .drop("totals")
        .join(made.drop("below", "above"), "node", "left")
    )
    nodes = materialize(
        nodes.withColumn(
            "feature", get(array_literal(features, "string"), "feature_no")
        )
    )
    return Tree(
        nodes, *nodes.agg(F.count("*"), zeroifnull(F.max("tree_depth"))).first()
    )


def with_tree_prediction(
    rows: DataFrame, tree: Tree, features: Sequence[str], packed_in: str | None = None
) -> DataFrame:
    """Add the `leaf_depth`, `predicted` label and `purity` of the leaf that each row reaches."""
    tests = tree.nodes.select("node", "feature_no", "threshold").dropna()
    placed = rows.select(lit(""), struct("*")).toDF("node", "row")
    values = (
        col(f"row.{packed_in}")
        if packed_in
        else _values([f"row.{name}" for name in features])
    )
    for level in range(tree.depth):
        is_saved = tree.size > BROADCAST_ROWS or level % _LEVELS_PER_SAVE == 0
        placed = _route_to_children(
            materialize(placed) if is_saved else placed,
            tests,
            tree.size,
            get(values, "feature_no"),
        )
    leaves = tree.nodes.selectExpr(
        "node", "tree_depth AS leaf_depth", "predicted", "purity"
    )
    return join_lookup(placed, leaves, ["node"], tree.size, "left").select(
        "row.*", *leaves.columns[1:]
    )


def heap_index() -> Column:
    """Number each `node` of up to 61 levels: node n has 2n + 1 above its threshold, and 2n + 2 below."""
    return conv(concat(lit("1"), "node"), 2, 10).cast("bigint") - 1


def _values(features: Sequence[str], packed_in: str | None = None) -> Column:
    return (col(packed_in) if packed_in else array(*features)).cast("array<double>")


def _build_root_examples(rows: DataFrame, values: Column, label: str) -> DataFrame:
    """The distinct rows with their `count`. Their `values` map a feature's number to its value, unless that is 0."""
    labelled = rows.select(lit(""), values, label).toDF("node", "values", "label")
    places = "array_compact(transform(values, (value, place) -> if(value <=> 0, NULL, place))) AS places"
    listed = labelled.selectExpr(
        "node", "label", places, "filter(values, value -> NOT value <=> 0) AS values"
    )
    distinct = ensure_min_partitions(listed.groupBy(*listed.columns).count())
    return materialize(
        distinct.withColumn("values", map_from_arrays("places", "values")).drop(
            "places"
        )
    )


def _sparse_feature_value() -> Column:
    return expr("if(map_contains_key(values, feature_no), values[feature_no], 0)")


def _grow_subtrees(examples: DataFrame, rules: TreeParams, tasks: int) -> DataFrame:
    """Grow each small node to its leaves inside a task."""
    listed = examples.selectExpr(
        "node", "int(label)", "count", "map_keys(values)", "map_values(values)"
    )
    groups = (
        listed.toDF("node", "label", "count", "places", "values")
        .repartition(tasks, "node")
        .groupBy("node")
    )
    return settle(groups.applyInArrow(lambda own: rules.splits_below(own), SPLITS_DDL))


def _build_child_nodes(splits: DataFrame) -> DataFrame:
    return _with_node_stats(
        splits.selectExpr(
            "stack(2, node || '0', above, node || '1', below) AS (node, totals)"
        )
    )


def _class_counts(classes: int) -> list[Column]:
    return [
        expr(f"sum(if(label = {label}, count, 0)) AS class_{label}")
        for label in range(classes)
    ]


def _root(examples: DataFrame, classes: int) -> DataFrame:
    """The root with its `totals`, the rows of each class; there is none without examples."""
    return materialize(
        examples.groupBy("node").agg(array(*_class_counts(classes)).alias("totals"))
    )


def _with_node_stats(level: DataFrame) -> DataFrame:
    return level.selectExpr(
        "*",
        "length(node) AS tree_depth",
        "aggregate(totals, 0L, (so_far, own) -> so_far + own) AS row_count",
        "int(array_position(totals, array_max(totals)) - 1) AS predicted",
    ).withColumn("purity", array_max("totals") / col("row_count"))


def _route_to_children(
    placed: DataFrame, tests: DataFrame, test_count: int, value: Column
) -> DataFrame:
    """Move each row to a child of its `node`, by its `value` of the node's `feature_no`, unless there is no test."""
    turn = (value <= col("threshold")).cast("int").cast("string")
    tested = join_lookup(placed, tests, ["node"], test_count, "left")
    return tested.withColumn("node", concat_ws("", "node", turn)).drop(
        "feature_no", "threshold"
    )


def _with_sampled_features(
    examples: DataFrame, level: DataFrame, width: int, size: int, count: int | None
) -> DataFrame:
    """Blank out all but `count` of the `size` values, the same ones throughout a node."""
    if count is None:
        return examples
    shuffled = f"array_sort(transform(sequence(0, {size - 1}), n -> struct(xxhash64(node, n), n AS feature_no)))"
    drawn = level.selectExpr(
        "node", f"slice({shuffled}.feature_no, 1, {count}) AS drawn"
    )
    blanked = map_filter("values", lambda number, _: array_contains("drawn", number))
    return join_lookup(examples, drawn, ["node"], width * count).withColumn(
        "values", blanked
    )


def _list_candidate_splits(
    examples: DataFrame, level: DataFrame, width: int, example_count: int, classes: int
) -> DataFrame:
    """List every midpoint between a feature's consecutive values in a node, with the counts on both sides."""
    listed = examples.selectExpr(
        "node", "label", "count", "explode(values) AS (feature_no, value)"
    )
    others = settle(
        listed.groupBy("node", "feature_no", "value").agg(*_class_counts(classes))
    )
    running = {f"so_far_{label}": f"class_{label}" for label in range(classes)}
    sums = others.groupBy("node", "feature_no").agg(
        *(expr(f"sum({own}) AS {own}") for own in running.values())
    )
    rest = (f"totals[{label}] - {own}" for label, own in enumerate(running.values()))
    zeros = join_lookup(sums, level.select("node", "totals"), ["node"], width)
    counts = others.filter("value IS NOT NULL").union(
        zeros.selectExpr("node", "feature_no", "0D", *rest)
    )
    counts = counts.filter(f"{' + '.join(running.values())} > 0")
    walked = with_window_columns(
        counts,
        ["node", "feature_no"],
        ["value"],
        running=running,
        previous=["value"],
        largest_group=example_count,
    )
    below = [f"({so_far} - {own})" for so_far, own in running.items()]
    above = [f"(totals[{label}] - {part})" for label, part in enumerate(below)]
    candidates = join_lookup(
        walked.filter("previous IS NOT NULL"),
        level.select("node", "totals"),
        ["node"],
        width,
    )
    return candidates.selectExpr(
        "node",
        "feature_no",
        "(previous.value + value) / 2 AS threshold",
        f"array({', '.join(below)}) AS below",
        f"array({', '.join(above)}) AS above",
        f"{' + '.join(below)} AS rows_below",
        f"{' + '.join(above)} AS rows_above",
    )


def _impurity(criterion: str, classes: int) -> Column:
    below, above = (
        CRITERIA[criterion](
            [f"try_divide({side}[{label}], rows_{side})" for label in range(classes)]
        )
        for side in ("below", "above")
    )
    return expr(
        f"(rows_below * ({below}) + rows_above * ({above})) / (rows_below + rows_above)"
    )


def _select_best_splits(splits: DataFrame, by: Sequence[str], groups: int) -> DataFrame:
    splits = settle(splits)
    least = splits.groupBy(*by).agg(expr("min(impurity) AS least"))
    tied = join_lookup(splits, least, by, groups).filter(
        f"impurity <= least + {TIE_TOLERANCE}"
    )
    details = ", ".join(name for name in splits.columns if name not in by)
    first = expr(f"min_by(struct({details}), struct(feature_no, threshold)) AS first")
    return tied.groupBy(*by).agg(first).select(*by, "first.*")
