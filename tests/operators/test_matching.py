import tracemalloc

import numpy as np
import pyarrow as pa

from millrace.operators.matching import match_batches
from millrace.operators.matrices import to_lists


def test_matches_full_batch_of_high_dimensional_vectors_in_bounded_memory():
    vectors = np.random.default_rng(2).integers(0, 256, (10_000, 784), np.int16)
    columns = {
        "search": np.zeros(10_000, np.int32),
        "id": np.arange(10_000),
        "fold": pa.nulls(10_000, pa.int32()),
    }
    examples = pa.record_batch(columns | {"vector": to_lists(vectors)})
    tracemalloc.start()
    matches = pa.Table.from_batches(
        match_batches(pa.table(examples[:1]), 3, [examples])
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    ids, sq_distances = (
        np.concatenate(matches[name].to_numpy())
        for name in ("neighbour_id", "squared_distance")
    )
    expected_ids = np.square(vectors - vectors[0].astype(float)).sum(axis=1).argsort()
    assert (
        ids[sq_distances.argsort()[:3]].tolist() == expected_ids[:3].tolist()
        and peak_bytes < 20e6
    )
