"""Word shingle sets and their MinHash signatures, computed on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from landfall.llm.batches import sizes_to_bounds, run_bounds, mix_hashes

SIGNATURE_LENGTH = 128
# Bytes of text that a task shingles per batch.
TEXT_BLOCK_BYTES = 2**22

_SEEDS = np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64) * np.uint64(
    0x9E3779B97F4A7C15
)
_MULTIPLIERS = (mix_hashes(_SEEDS.copy()) | 1).astype(np.uint32)
_SHINGLES_PER_BATCH = 1024
_CELLS_PER_BATCH = 2**21


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``width`` words.

    Words are split on ASCII whitespace and compared exactly. A text with fewer than ``width`` words produces
    one shingle, and a null or blank text produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.fill_null("")))
    words = tokens.flatten().cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(False)),
        np.uint64,
        len(words.dictionary),
    )
    word_counts = pc.list_value_length(tokens).to_numpy()
    is_blank = pc.equal(pc.list_element(tokens, 0), "").to_numpy(False)

    # Pad after each text so that shingles don't cross text boundaries.
    padded = np.insert(
        word_hashes[words.indices.to_numpy()],
        np.repeat(sizes_to_bounds(word_counts)[1:], width),
        0,
    )
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles += padded[offset : offset + len(shingles)]
        mix_hashes(shingles)
    starts = sizes_to_bounds(word_counts + width)[:-1]
    sizes = np.where(is_blank, 0, np.maximum(word_counts - width + 1, 1))
    sorted_shingles = (
        np.sort(shingles[start : start + size])
        for start, size in zip(starts, sizes, strict=True)
    )
    return [hashes[run_bounds(hashes)[:-1]] for hashes in sorted_shingles]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature. Two sets match at each position with probability equal to their Jaccard similarity."""
    values = shingles.astype(np.uint32)
    min_hashes = np.full(SIGNATURE_LENGTH, np.iinfo(np.uint32).max, "<u4")
    for start in range(0, len(values), _SHINGLES_PER_BATCH):
        np.minimum(
            min_hashes,
            (_MULTIPLIERS[:, None] * values[start : start + _SHINGLES_PER_BATCH]).min(
                axis=1
            ),
            out=min_hashes,
        )
    return min_hashes


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Jaccard similarity of two shingle sets. At least one must be non-empty."""
    n_shared = len(np.intersect1d(left, right, assume_unique=True))
    return n_shared / (len(left) + len(right) - n_shared)


def count_shared_shingles(
    left: list[np.ndarray], right: list[np.ndarray] | None = None
) -> np.ndarray:
    """Return pairwise intersection sizes between ``left`` and ``right``, or between different sets of ``left``.

    Computed as a product of incidence matrices, restricted to shingles that occur in more than one set.
    """
    sets = left + (right or [])
    shingles = np.concatenate(sets)
    order = shingles.argsort()
    doc_freqs = np.diff(run_bounds(shingles[order]))
    row_indices = np.repeat(np.arange(len(sets), dtype=np.int32), list(map(len, sets)))[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    bounds = sizes_to_bounds(doc_freqs)
    batch_size = max(1, _CELLS_PER_BATCH // len(sets))
    shared_counts = np.zeros((len(left), len(right or left)))
    for start in range(0, len(doc_freqs), batch_size):
        batch_freqs = doc_freqs[start : start + batch_size]
        incidence = np.zeros((len(sets), len(batch_freqs)), np.float32)
        incidence[
            row_indices[bounds[start] : bounds[start + len(batch_freqs)]],
            np.repeat(np.arange(len(batch_freqs)), batch_freqs),
        ] = 1
        shared_counts += incidence[: len(left)] @ incidence[-shared_counts.shape[1] :].T
    return shared_counts
