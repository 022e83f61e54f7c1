"""SuperMinHash signatures (Ertl, 2017) and their LSH band keys.

Each element of a set draws its own permutation of the signature's slots. At rank j, its hash value
for its j-th slot is j plus a random fraction, and every slot keeps the minimum value. As with plain
MinHash, two signatures match in a slot with probability equal to the sets' Jaccard similarity.
However, an element that is the minimum in one slot is less likely to be the minimum in another,
which lowers the variance.
"""

import numpy as np

from dayledger.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64

EMPTY_SLOT = np.iinfo(np.uint64).max


def draw_swaps_and_hashes(
    elements: np.ndarray, rank: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's swap index (``rank`` to ``size - 1``) and its hash, scaled by 2^32."""
    bits = mix64(elements + (rank + 1) * GOLDEN_GAMMA % 2**64)
    swap_indices = rank + ((bits >> 32) * (size - rank) >> 32).astype(np.int64)
    return swap_indices, bits & 0xFFFFFFFF | rank << 32


def compute_signatures(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute a signature of ``size`` values per set. Empty sets get ``EMPTY_SLOT`` in every slot.

    All elements advance one rank at a time. A set terminates early once all its slots are filled,
    because later ranks produce larger values. Large sets finish after the first rank.
    """
    signatures = np.full((len(sets), size), EMPTY_SLOT, dtype=np.uint64)

    def update_slots(
        set_indices: np.ndarray, slots: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Update each slot's minimum and return a mask of elements whose set has empty slots."""
        np.minimum.at(signatures.ravel(), set_indices * size + slots, values)
        return (signatures.max(axis=1) == EMPTY_SLOT)[set_indices]

    elements, set_indices = sets.values, sets.owners()
    slots, values = draw_swaps_and_hashes(elements, 0, size)
    active = update_slots(set_indices, slots, values)
    elements, set_indices = elements[active], set_indices[active]

    # One Fisher-Yates shuffle per remaining element, with the first swap already applied.
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size)), len(elements)
    )
    starts = np.arange(len(elements)) * size
    permutations[starts + slots[active]] = 0
    rank = 1
    while len(elements):
        swap_indices, values = draw_swaps_and_hashes(elements, rank, size)
        slots = permutations[starts + swap_indices]
        permutations[starts + swap_indices] = permutations[starts + rank]
        active = update_slots(set_indices, slots, values)
        elements, set_indices, starts = (
            elements[active],
            set_indices[active],
            starts[active],
        )
        rank += 1
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one key per signature and band. Keys match when the same band has the same values."""
    banded = signatures.reshape(len(signatures), num_bands, -1)
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for values in np.moveaxis(banded, 2, 0):
        keys = mix64(keys + values)
    return keys.view(np.int64)
