import pytest

from millrace.ml.network import TrainingSchedule, train_dense_network
from tests.support import work_done


@pytest.fixture
def images(spark):
    pixels_expr = "transform(sequence(0, 15), n -> if(n % 2 = id % 2, 200, 0) + pmod(hash(id, n), 50)) AS pixels"
    return spark.range(1200).selectExpr("id", "int(id % 2) AS label", pixels_expr)


def test_training_round_collects_one_network_to_driver(spark, images):
    with work_done(spark) as metrics:
        network = train_dense_network(
            images, "id", "label", (16, 2000, 2), 1, TrainingSchedule(repeats=1)
        )
    state_bytes = 3 * sum(param.nbytes for layer in network.layers for param in layer)
    assert 0 < metrics["collected"] < 1.5 * state_bytes


def test_large_input_uses_larger_shards_instead_of_more_rounds(spark, images):
    schedule = TrainingSchedule(
        rate=0.05,
        step_images=8,
        workers=2,
        shard_images=10,
        most_rounds=3,
        long_shard_images=100,
    )
    with work_done(spark) as metrics:
        network = train_dense_network(images, "id", "label", (16, 2), 1, schedule)
    assert [schedule.layout(num_images) for num_images in (40, 600, 1200)] == [
        (2, 2),
        (3, 2),
        (3, 4),
    ]
    assert (
        metrics["jobs"] < 15
        and network.score(images).filter("label != predicted").isEmpty()
    )
