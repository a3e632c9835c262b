"""Small neural networks for square greyscale images: batch inference, table persistence and data-parallel training."""

import math
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, concat, lit, pmod, xxhash64

from millrace.execution import create_local_dataframe, task_count
from millrace.functions.arrays import array_argmax
from millrace.functions.sampling import SEED
from millrace.operators.images import WHITE, convolve, max_pool
from millrace.operators.matrices import to_lists, to_matrix
from millrace.operators.passes import PARTIAL, tree_sum, serialize_partial
from millrace.sources.tables import save_new_table
from millrace.workspace import allocate_new_folder

BATCH_SIZE = 64

# Adam's exponential decay rates for the first and second moment estimates (beta1 and beta2).
MOMENTUM_DECAY, ENERGY_DECAY = 0.9, 0.999

_LAYOUT_SCHEMA = "layer int, shape array<int>"
_WEIGHTS_SCHEMA = "layer int, piece int, numbers binary"
_VALUES_PER_CHUNK = 2**16


class Layer(NamedTuple):
    """The weights and biases of one layer.

    Weights of shape (input, output) define a dense layer. Shape (row, column, input, output) defines a convolution
    with "same" padding, followed by 2x2 max pooling.
    """

    weights: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True)
class Network:
    """A feed-forward network with ReLU activations and a softmax output. Input pixels are divided by 255."""

    layers: Sequence[Layer]

    def score(self, images_df: DataFrame) -> DataFrame:
        """Add class `probabilities` for each row's `pixels` and their argmax as `predicted` (the first on ties)."""
        broadcast_layers = images_df.sparkSession.sparkContext.broadcast(
            [tuple(layer) for layer in self.layers]
        )

        @arrow_udf("array<double>")
        def predict_probabilities(pixels: pa.Array) -> pa.Array:
            inputs = to_matrix(pixels) / WHITE
            batches = (
                inputs[start : start + BATCH_SIZE]
                for start in range(0, len(inputs), BATCH_SIZE)
            )
            return to_lists(
                np.concatenate(
                    [
                        _forward_pass(broadcast_layers.value, batch)[-1]
                        for batch in batches
                    ]
                )
            )

        # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for each reference to its result.
        scored_df = images_df.withColumn(
            "probabilities", predict_probabilities.asNondeterministic()("pixels")
        )
        return scored_df.withColumn("predicted", array_argmax("probabilities"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the layer shapes to `layout` as JSON and the parameters to `weights` as little-endian doubles."""
        shapes = [
            (layer_idx, layer.weights.shape)
            for layer_idx, layer in enumerate(self.layers)
        ]
        chunk_rows = []
        for layer_idx, layer in enumerate(self.layers):
            params = _flatten([layer]).astype("<f8")
            chunks = np.array_split(params, math.ceil(len(params) / _VALUES_PER_CHUNK))
            chunk_rows += [
                (layer_idx, chunk_idx, chunk.tobytes())
                for chunk_idx, chunk in enumerate(chunks)
            ]
        create_local_dataframe(spark, shapes, _LAYOUT_SCHEMA).coalesce(1).write.mode(
            "overwrite"
        ).json(f"{folder}/layout")
        create_local_dataframe(spark, chunk_rows, _WEIGHTS_SCHEMA).write.mode(
            "overwrite"
        ).parquet(f"{folder}/weights")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Network":
        """Load a network written by `save`."""
        chunk_rows = sorted(
            spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{folder}/weights").collect()
        )
        shapes = [
            row.shape
            for row in sorted(
                spark.read.schema(_LAYOUT_SCHEMA).json(f"{folder}/layout").collect()
            )
        ]
        return cls(
            _unflatten(
                np.frombuffer(b"".join(row.numbers for row in chunk_rows), "<f8"),
                shapes,
            )
        )


class TrainingSchedule(NamedTuple):
    """Training hyperparameters, independent of table and cluster size.

    Attributes:
        step_images: the mini-batch size for each Adam step.
        dropout, input_dropout: the dropout rates for the hidden layers and the input pixels.
        workers: the number of shards trained in parallel and averaged after each round.
        shard_images: the approximate maximum images per shard. Larger tables use more rounds per epoch.
        repeats: the number of local passes over a shard in each round.
        most_rounds: the maximum rounds per epoch, capped because they run sequentially. Beyond it, shards grow.
        long_shard_images: the approximate maximum images per enlarged shard. Beyond it, more shards run in parallel.
    """

    rate: float = 0.003
    step_images: int = 32
    dropout: float = 0.2
    input_dropout: float = 0.2
    workers: int = 4
    shard_images: int = 1000
    repeats: int = 3
    most_rounds: int = 12
    long_shard_images: int = 16_000

    def layout(self, num_images: int) -> tuple[int, int]:
        """Return the rounds per epoch and shards per round needed to cover all images."""
        rounds = min(
            math.ceil(num_images / (self.workers * self.shard_images)), self.most_rounds
        )
        max_shard_size = max(self.shard_images, self.long_shard_images)
        return rounds, max(
            self.workers, math.ceil(num_images / (max(1, rounds) * max_shard_size))
        )


QUICK_SCHEDULE = TrainingSchedule()


def train_dense_network(
    images_df: DataFrame,
    key: str,
    label: str,
    layer_sizes: Sequence[int],
    passes: int = 4,
    schedule: TrainingSchedule = QUICK_SCHEDULE,
) -> Network:
    """Train a dense network and return the final model from `iter_dense_network_epochs`."""
    return deque(
        iter_dense_network_epochs(images_df, key, label, layer_sizes, passes, schedule),
        maxlen=1,
    )[0]


def iter_dense_network_epochs(
    images_df: DataFrame,
    key: str,
    label: str,
    layer_sizes: Sequence[int],
    passes: int,
    schedule: TrainingSchedule,
) -> Iterator[Network]:
    """Train a dense network with cross-entropy loss and yield it after each epoch.

    `layer_sizes` runs from the pixel count to the class count. Rows are hash-partitioned by `key` into rounds and
    shards, and stored by round. In each round, every shard starts from the shared weights and Adam moments, and the
    results are averaged (Stich, 2019). MLlib's sigmoid perceptron would need a full pass for every step. The result
    does not depend on the input partitioning or the number of cores.
    """
    shapes = list(pairwise(layer_sizes))
    rng = np.random.default_rng(SEED)
    initial_layers = [
        Layer(rng.normal(0, math.sqrt(2 / shape[0]), shape), np.zeros(shape[1]))
        for shape in shapes
    ]
    rounds, workers = schedule.layout(images_df.count())
    hashed_df = images_df.select(xxhash64(key), concat(array(label), "pixels"))
    shards_df = _materialize_shards(hashed_df, rounds, workers)
    schedule = schedule._replace(workers=workers)
    training_state = _Lesson(
        np.outer([1, 0, 0], _flatten(initial_layers)).astype(np.float32),
        0,
        shapes,
        schedule,
    )
    for _ in range(passes):
        for round_no in range(rounds):
            training_state = training_state.given_to(
                shards_df.filter(col("round_no") == round_no)
            )
        yield Network(_unflatten(training_state.state[0].astype(np.float64), shapes))


def score_networks(networks: Sequence[Network], label: str) -> Column:
    """Score `pixels` with each network, returning an array of the `predicted` class and true-label `probability`."""

    @arrow_udf("array<struct<predicted: int, probability: double>>")
    def score(labels: pa.Array, pixels: pa.Array) -> pa.Array:
        inputs = to_matrix(pixels) / WHITE
        row_indices = np.arange(len(labels), dtype=np.int32)
        probabilities = np.stack(
            [_forward_pass(network.layers, inputs)[-1] for network in networks], axis=1
        )
        fields = [
            probabilities.argmax(axis=2).astype(np.int32).ravel(),
            probabilities[row_indices, :, labels.to_numpy()].ravel(),
        ]
        scores = pa.StructArray.from_arrays(fields, ["predicted", "probability"])
        return pa.ListArray.from_arrays(
            np.arange(len(labels) + 1, dtype=np.int32) * len(networks), scores
        )

    return score(label, "pixels")


def _materialize_shards(df: DataFrame, rounds: int, workers: int) -> DataFrame:
    """Serialise rows of (hash, label and pixels) into one binary row per shard and save them as a table."""

    def serialize_shard(shard: pa.Table) -> pa.Table:
        matrix = to_matrix(shard.sort_by("draw")["values"]).astype(np.int16)
        return pa.table(
            {
                "round_no": [shard["shard"][0].as_py() // workers],
                "images": [matrix.tobytes()],
            }
        )

    spark = df.sparkSession
    num_shards = max(1, rounds) * workers
    sharded_df = df.toDF("draw", "values").withColumn(
        "shard", pmod("draw", lit(num_shards)).cast("int")
    )
    grouped = sharded_df.repartitionById(
        max(workers, task_count(spark, num_shards, 1)), "shard"
    ).groupBy("shard")
    serialized_df = grouped.applyInArrow(
        serialize_shard, "round_no bigint, images binary"
    )
    return save_new_table(
        serialized_df, allocate_new_folder(spark, "network_shards"), "round_no"
    )


def _flatten(layers: Sequence[Layer]) -> np.ndarray:
    return np.concatenate([part.ravel() for layer in layers for part in layer])


def _unflatten(params: np.ndarray, shapes: Sequence[Sequence[int]]) -> list[Layer]:
    """Build layers as zero-copy views of the flat `params` array."""
    parts = np.split(
        params,
        np.cumsum([size for shape in shapes for size in (math.prod(shape), shape[-1])]),
    )
    return [
        Layer(parts[2 * n].reshape(shape), parts[2 * n + 1])
        for n, shape in enumerate(shapes)
    ]


def _forward_pass(
    layers: Sequence[Layer], inputs: np.ndarray, masks: Sequence[np.ndarray] = ()
) -> list[np.ndarray]:
    """Return each layer's input, with any dropout mask applied, followed by the output probabilities."""
    activations = []
    image_size = math.isqrt(inputs.shape[1])
    for layer_idx, (weights, bias) in enumerate(layers):
        activations.append(inputs * masks[layer_idx] if masks else inputs)
        if weights.ndim == 4:
            outputs = (
                max_pool(
                    convolve(
                        activations[-1].reshape(
                            len(inputs), image_size, image_size, -1
                        ),
                        weights,
                    )
                )
                + bias
            )
            image_size //= 2
        else:
            outputs = activations[-1].reshape(len(inputs), -1) @ weights + bias
        inputs = np.maximum(outputs, 0)
    exp_logits = np.exp(outputs - outputs.max(axis=1, keepdims=True))
    return [*activations, exp_logits / exp_logits.sum(axis=1, keepdims=True)]


def _compute_gradient(
    layers: Sequence[Layer],
    batch: np.ndarray,
    schedule: TrainingSchedule,
    rng: np.random.Generator,
) -> np.ndarray:
    """Compute a mini-batch gradient. Dividing by the full batch size avoids overweighting a short final batch."""
    dropout_rates = [schedule.input_dropout] + [schedule.dropout] * (len(layers) - 1)
    masks = [
        (rng.random((len(batch), len(layer.weights)), np.float32) >= dropout)
        / np.float32(1 - dropout)
        for layer, dropout in zip(layers, dropout_rates, strict=True)
    ]
    *activations, error = _forward_pass(
        layers, batch[:, 1:].astype(np.float32) / WHITE, masks
    )
    error[np.arange(len(batch)), batch[:, 0]] -= 1
    gradients = []
    for layer_idx in reversed(range(len(layers))):
        gradients.append(Layer(activations[layer_idx].T @ error, error.sum(axis=0)))
        if layer_idx:
            error = (
                (error @ layers[layer_idx].weights.T)
                * masks[layer_idx]
                * (activations[layer_idx] > 0)
            )
    return _flatten(gradients[::-1]) / schedule.step_images


class _Lesson(NamedTuple):
    """Training state shared by all shards at the start of a round: parameters, Adam moments and the step count."""

    state: np.ndarray
    steps: int
    shapes: Sequence[Sequence[int]]
    schedule: TrainingSchedule

    def given_to(self, shards_df: DataFrame) -> "_Lesson":
        """Train on each shard and return the average state, weighted by shard size."""

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (shard for batch in batches for shard in batch["images"]):
                matrix = np.frombuffer(shard.as_buffer(), np.int16).reshape(
                    -1, 1 + self.shapes[0][0]
                )
                state, steps = self.learn(matrix)
                yield serialize_partial(len(matrix) * np.append([1.0, steps], state))

        total = tree_sum(
            shards_df.mapInArrow(train_partition, PARTIAL),
            self.schedule.workers,
            collected=1,
        )
        if not np.any(total):
            return self
        state = (total[2:] / total[0]).astype(np.float32).reshape(self.state.shape)
        return self._replace(state=state, steps=round(total[1] / total[0]))

    def learn(self, matrix: np.ndarray) -> tuple[np.ndarray, int]:
        """Run Adam on rows of (label, pixels) and return the updated state and cumulative step count."""
        params, first_moment, second_moment = state = self.state.copy()
        layers = _unflatten(params, self.shapes)
        rng = np.random.default_rng([SEED, self.steps, len(matrix)])
        shuffled_indices = np.concatenate(
            [rng.permutation(len(matrix)) for _ in range(self.schedule.repeats)]
        )
        for step, batch_indices in enumerate(
            batched(shuffled_indices, self.schedule.step_images), start=self.steps + 1
        ):
            gradient = _compute_gradient(
                layers, matrix[list(batch_indices)], self.schedule, rng
            )
            first_moment += (1 - MOMENTUM_DECAY) * (gradient - first_moment)
            second_moment += (1 - ENERGY_DECAY) * (gradient * gradient - second_moment)
            bias_correction = math.sqrt(1 - ENERGY_DECAY**step) / (
                1 - MOMENTUM_DECAY**step
            )
            params -= (
                self.schedule.rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
        return state, step
