"""Tests that the sort used to group terms is stable, preserving their summation order."""

import numpy as np
import pytest

from pairpick.operators import tile_product


@pytest.mark.parametrize("lowest", [0, 2**53 - 50, 2**62])
def test_slot_sort_is_stable_at_any_magnitude(lowest):
    slots = lowest + np.random.default_rng(1).integers(0, 50, 1000)
    sorted_slots, sort_indices = tile_product._sort_with_indices(slots)
    assert sort_indices.tolist() == sorted(range(len(slots)), key=slots.item)
    assert sorted_slots.tolist() == sorted(slots.tolist())
