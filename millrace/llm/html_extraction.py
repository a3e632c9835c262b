"""Main-text extraction: gradient-boosted trees score every DOM node, and a decoder selects a consistent subtree.

The trees are trained with MLlib on a bounded sample of labelled pages, then sent to the tasks as arrays. Each page
is parsed, scored and decoded in the task that reads it, so its nodes are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from millrace.execution import settle
from millrace.functions.sampling import SEED
from millrace.llm.batches import to_list_array, batched_text_udf, slice_texts
from millrace.llm.node_features import Forest, decode, node_features
from millrace.llm.page_layouts import SyntheticLayout
from millrace.llm.tables import bounded_sample, unique_output_path, with_struct_fields

SAMPLE_PAGES = 200
SYNTHETIC_PAGES = 1_600
MAX_TRAINING_PAGES = 2_000

# Keep slices small, since a page's parsed nodes take many times its raw size in memory.
_SLICE_BYTES = 512 << 10

# Use a fixed partition count, since MLlib's feature bins depend on how the rows are partitioned.
_TRAINING_TASKS = 6


@dataclass(frozen=True)
class NodeModel:
    """Gradient-boosted trees as flat node arrays. A leaf is its own child, so every traversal takes `depth` steps."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return, for each feature row, the log-odds that its DOM node contains main text."""
        row_idx = np.arange(len(features))
        scores = np.zeros(len(features))
        for root in self.roots:
            node = np.full(len(features), root)
            for _ in range(self.depth):
                node = self.children[
                    node,
                    (features[row_idx, self.feature[node]] > self.threshold[node]).view(
                        np.int8
                    ),
                ]
            scores += self.value[node]
        return scores


def extract_main_text(pages: DataFrame, model: NodeModel) -> DataFrame:
    """Extract the article from each row's full-page `html` into `text`, one block per line, with length `n_chars`.

    Null pages, empty pages and pages without an article produce an empty string. Malformed markup is repaired roughly
    as in a browser. Rows are processed independently, including duplicates, and existing columns with these names are
    replaced. Subtrees that score exactly zero are excluded. Each page is parsed in full, which takes a few dozen times
    its size in memory.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        forest = Forest(html_batch.to_pylist())
        return pa.array(
            forest.texts(decode(forest, model.log_odds(node_features(forest))))
        )

    text = batched_text_udf(extract_batch, "string", _SLICE_BYTES)("html")
    return with_struct_fields(pages, struct(text.alias("text"))).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def fit_node_model(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    trees: int = 24,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> NodeModel:
    """Train on up to `max_pages` rows of `html` and `main_text`. Nodes containing a `main_text` line are positive."""
    sample_df = bounded_sample(
        settle(labelled_df.select("html", "main_text")), ["html"], max_pages
    )
    nodes_df = sample_df.repartition(_TRAINING_TASKS).mapInArrow(
        _label_nodes, "features array<float>, label boolean"
    )
    train_df = settle(
        nodes_df.select(
            array_to_vector("features").alias("features"), col("label").cast("double")
        )
    )
    if train_df.isEmpty():
        raise ValueError("There are no labelled pages.")
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        minInstancesPerNode=40,
        featureSubsetStrategy="0.5",
        seed=SEED,
    )
    return _to_node_model(labelled_df.sparkSession, classifier.fit(train_df), depth)


def build_weak_labels(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    layout_pages: int = SYNTHETIC_PAGES,
) -> DataFrame:
    """Build weakly labelled `html` and `main_text` training rows from at most `sample_pages` unlabelled pages.

    Articles marked with semantic tags are used as labels, unless they contain ambiguously named elements. The full
    sampled texts are also embedded in about `layout_pages` random synthetic layouts to represent other sites.
    Placeholder text is used where no text is available.
    """
    sample_df = settle(bounded_sample(pages.select("html"), ["html"], sample_pages))
    placeholder_df = pages.sparkSession.range(1, numPartitions=1).select(
        lit(None).cast("string")
    )
    label_fn = partial(
        _label_pages, layouts=-(-layout_pages // (sample_df.count() + 1))
    )
    return (
        sample_df.union(placeholder_df)
        .repartition(_TRAINING_TASKS)
        .mapInArrow(label_fn, "html string, main_text string")
    )


def _label_pages(
    batches: Iterator[pa.RecordBatch], layouts: int
) -> Iterator[pa.RecordBatch]:
    for html in (html for batch in batches for html in batch["html"].to_pylist()):
        forest = Forest([html])
        contains_headline = (forest.below(forest.marks["headline"]) > 0) & (
            forest.above(forest.marks["main"]) > 0
        )
        is_article = (forest.above(forest.marks["main"]) > 0) & (
            forest.above(forest.is_chrome & ~contains_headline) == 0
        )
        [article], [full_text] = forest.texts(is_article), forest.texts(forest.is_text)
        examples = (
            [(html, article)]
            if article and not (is_article & forest.marks["topic"]).any()
            else []
        )
        blocks = (article or full_text or "Some words of text.").split("\n")
        for layout_idx in range(layouts):
            layout = SyntheticLayout(
                blocks, xxhash.xxh3_64_intdigest(full_text.encode(), layout_idx)
            )
            examples.append((layout.page(), layout.main_text))
        yield pa.record_batch(
            list(map(list, zip(*examples, strict=True))), ["html", "main_text"]
        )


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for pages in (
        batch[chunk]
        for batch in batches
        for chunk in slice_texts(batch["html"], _SLICE_BYTES)
    ):
        forest = Forest(pages["html"].to_pylist())
        main_lines = [
            set((text or "").split("\n")) - {""}
            for text in pages["main_text"].to_pylist()
        ]
        is_main = np.array(
            [
                node.text in main_lines[page_idx]
                for node, page_idx in zip(forest.nodes, forest.page, strict=True)
            ]
        )
        features = node_features(forest)
        feature_rows = to_list_array(
            np.full(len(features), features.shape[1]), features.ravel()
        )
        yield pa.record_batch(
            {"features": feature_rows, "label": forest.below(is_main) > 0}
        )


def _to_node_model(
    spark: SparkSession, model: GBTClassificationModel, depth: int
) -> NodeModel:
    """Convert an MLlib model by saving it and reading it back, since PySpark exposes tree nodes only in saved form."""
    model_path = unique_output_path(spark, "node_model")
    model.save(model_path)
    node_rows = sorted(
        spark.read.parquet(f"{model_path}/data").collect(),
        key=lambda row: (row.treeID, row.nodeData.id),
    )
    tree_ids = np.array([row.treeID for row in node_rows])
    nodes = [row.nodeData for row in node_rows]
    roots = np.flatnonzero(np.diff(tree_ids, prepend=-1))
    children = [
        (node.leftChild, node.rightChild) if node.leftChild >= 0 else (node.id, node.id)
        for node in nodes
    ]
    return NodeModel(
        roots=roots,
        feature=np.array([max(0, node.split.featureIndex) for node in nodes]),
        threshold=np.array(
            [(node.split.leftCategoriesOrThreshold or [0.0])[0] for node in nodes]
        ),
        children=np.array(children) + roots[tree_ids, None],
        value=2
        * np.array(model.treeWeights)[tree_ids]
        * [node.prediction for node in nodes],
        depth=depth,
    )
