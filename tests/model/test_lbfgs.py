import numpy as np

from topicloom.model import lbfgs


def test_incremental_inner_products_match_full_recompute_over_sliding_window():
    weights, gradients = np.random.default_rng(0).normal(size=(2, 15, 30))
    inner_products = np.empty((0, 0))
    for end in range(1, 16):
        window = slice(max(end - 11, 0), end)
        weight_deltas = np.diff(weights[window], axis=0)
        gradient_deltas = np.diff(gradients[window], axis=0)
        basis = np.vstack([weight_deltas, gradient_deltas, gradients[end - 1]])
        latest_vectors = basis[lbfgs.latest_basis_indices(len(basis))]
        inner_products = lbfgs._update_inner_products(
            inner_products, latest_vectors @ basis.T
        )
        assert len(latest_vectors) <= 3
        assert np.allclose(inner_products, basis @ basis.T)
