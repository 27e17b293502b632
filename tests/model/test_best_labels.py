import numpy as np
import pyarrow as pa
import pytest

from topicloom.model import sharded_model
from topicloom.model.sparse import SparseRows
from topicloom.sources.array_files import write_arrays


def best_labels(at, counts, weights):
    shard_paths = tuple(at(f"shard-{n}") for n in range(4))
    for path, shard_weights in zip(shard_paths, np.hsplit(weights, 4), strict=True):
        write_arrays(path, [shard_weights])
    vectors = pa.array(
        [{"indices": row.nonzero()[0], "values": row[row > 0]} for row in counts]
    )
    matrices = sharded_model._load_shard_matrices(shard_paths)
    max_weights = sharded_model._get_max_term_weights(shard_paths)
    return sharded_model._predict_labels(vectors, matrices, max_weights).tolist()


@pytest.mark.parametrize("shift", [-9.0, 0.0, 9.0])
def test_predicts_argmax_across_shards_and_breaks_ties_by_lowest_label(at, shift):
    rng = np.random.default_rng(0)
    counts = rng.poisson(0.1, (500, 20)) * 1.0
    weights = rng.integers(-5, 6, (21, 12)) + shift
    expected = (counts @ weights[:-1] + weights[-1]).argmax(axis=1)
    assert len(set(expected // 3)) == 4
    assert best_labels(at, counts, weights) == expected.tolist()


def test_prunes_shards_that_cannot_contain_best_label(at, monkeypatch):
    rng = np.random.default_rng(1)
    counts = rng.poisson(0.3, (500, 20)) * 1.0
    weights = rng.random((21, 40))
    weights[-1, 10:], weights[0, 37], counts[:, 0], counts[7, 0] = -50, 99, 0, 1
    product_sizes = []
    original_times = SparseRows.times

    def spy_times(rows, dense):
        product_sizes.append(len(rows.order) * dense.shape[1])
        return original_times(rows, dense)

    monkeypatch.setattr(SparseRows, "times", spy_times)
    actual = best_labels(at, counts, weights)
    assert actual == (counts @ weights[:-1] + weights[-1]).argmax(axis=1).tolist()
    assert actual[7] == 37
    assert product_sizes == [500 * 4, 500 * 10, 10]
