import random

import numpy as np
import pyarrow as pa
import pytest

from dockcast.llm.components import cluster_within_tiles
from dockcast.llm.hamming_join import MultiIndex
from dockcast.llm.near_duplicates import (
    drop_near_duplicates,
    index_for_threshold,
    minhash,
    shingle_sets,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpus import apply_random_edits, generate_text, shingles_of


def get_non_root_nodes(components: dict) -> list[tuple]:
    return sorted((node, root) for node, root in components.items() if root < node)


@pytest.mark.parametrize(
    "index", [MultiIndex(20, 6), MultiIndex(4, 5, errors=2), MultiIndex(6, 3, errors=0)]
)
def test_signatures_within_radius_share_a_probe_for_any_error_distribution(index):
    rng = np.random.default_rng(0)
    signature = rng.integers(0, 2**16, (1, index.length), np.uint16)
    for _ in range(200):
        # Two signatures share no probe only if every chunk exceeds its error limit.
        error_positions = np.concatenate(
            [
                chunk * index.width + rng.permutation(index.width)[: index.errors + 1]
                for chunk in range(index.chunks)
            ]
        )
        for distance, should_match in ((index.radius, True), (index.radius + 1, False)):
            perturbed = signature.copy()
            perturbed[0, rng.permutation(error_positions)[:distance]] ^= 1
            assert (
                index.probes(signature) == index.probes(perturbed)
            ).any() == should_match


def test_signature_distances_follow_binomial_distribution_assumed_by_radius():
    pairs = [
        (text, apply_random_edits(text, 3, seed))
        for seed in range(1500)
        for text in [generate_text(seed, 190)]
    ]
    signatures = minhash(
        *shingle_sets(pa.array([text for pair in pairs for text in pair]), 5)
    )
    jaccard_dist = np.array(
        [len(a ^ b) / len(a | b) for a, b in (map(shingles_of, pair) for pair in pairs)]
    )
    z = (
        (signatures[::2] != signatures[1::2]).sum(axis=1) - 120 * jaccard_dist
    ) / np.sqrt(120 * jaccard_dist * (1 - jaccard_dist))
    assert abs(z.mean()) < 0.1 and abs(z.std() - 1) < 0.07


def test_index_layout_depends_on_threshold():
    assert [index_for_threshold(threshold) for threshold in (0.85, 0.8)] == [
        MultiIndex(20, 6),
        MultiIndex(24, 5),
    ]
    with pytest.raises(ValueError):
        index_for_threshold(0.01)


def test_tile_of_duplicates_needs_one_comparison_per_member():
    comparison_counts = []

    def always_match(left, right):
        comparison_counts.append(len(left))
        return np.ones(len(left), bool)

    assert (
        cluster_within_tiles(np.repeat([0, 1], 500), always_match).tolist()
        == [0] * 500 + [500] * 500
    )
    assert sum(comparison_counts) == 998
