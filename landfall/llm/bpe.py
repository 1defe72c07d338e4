"""Byte-level BPE that applies merges in bulk, in rank order.

A conventional encoder repeatedly scans each word for its best merge. Here Spark distributes the corpus's
distinct words across tasks. Each task indexes the positions of every mergeable token pair in its words and
makes one pass over the merges, in rank order. A merge visits only its own positions and indexes only the
new adjacent pairs. :mod:`landfall.llm.lexicon` maps the ids back to the texts without shuffling the texts.

Ids are packed into one binary value per document, as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.batches import (
    binary_array,
    split_batches,
    byte_view,
    concat_parts,
    run_bounds,
)
from landfall.llm.frames import select_texts
from landfall.llm.lexicon import MAX_LEXICON_BYTES, BatchTransform, build_corpus_encoder
from landfall.llm.wordwise import ID_TYPE, IDS_SCHEMA

# Pre-tokenize into contractions and runs of letters, digits, symbols or whitespace. Tokens never span matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NONE = -1
_DECODED_SCHEMA = f"{IDS_SCHEMA}, decoded binary"
_DECODE_BLOCK_BYTES = 2**21


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def encode(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    lexicon_bytes: int = MAX_LEXICON_BYTES,
) -> DataFrame:
    """Tokenize each row of ``documents`` into a row of ``doc_id`` and ``ids``, matching tiktoken's output.

    Null text is treated as empty and produces no ids. Special tokens are treated as ordinary text. ``ranks`` must
    contain all 256 single bytes. Rare words that don't fit in ``lexicon_bytes`` are encoded locally by each task.
    """
    return select_texts(documents).mapInArrow(
        _build_encoder(documents, ranks, lexicon_bytes), IDS_SCHEMA
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode token ids to bytes, returning ``doc_id``, ``ids`` and ``decoded``.

    Null ids decode to empty bytes. An id that isn't in ``ranks`` raises an error.
    """
    return encoded.select("doc_id", "ids").mapInArrow(
        _build_decoder(encoded.sparkSession, ranks), _DECODED_SCHEMA
    )


def round_trip(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    lexicon_bytes: int = MAX_LEXICON_BYTES,
) -> DataFrame:
    """Run :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    encoder = _build_encoder(documents, ranks, lexicon_bytes)
    decoder = _build_decoder(documents.sparkSession, ranks)
    return select_texts(documents).mapInArrow(
        lambda batches: decoder(encoder(batches)), _DECODED_SCHEMA
    )


def _build_encoder(
    documents: DataFrame, ranks: Mapping[bytes, int], lexicon_bytes: int
) -> BatchTransform:
    merges_bc = documents.sparkSession.sparkContext.broadcast(
        tuple(_MergeTable.of(ranks))
    )
    return build_corpus_encoder(
        documents,
        lambda words: _encode_words(words, _MergeTable(*merges_bc.value)),
        lexicon_bytes,
    )


def _build_decoder(spark: SparkSession, ranks: Mapping[bytes, int]) -> BatchTransform:
    vocab_bc = spark.sparkContext.broadcast(_tokens_by_id(ranks))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", _DECODE_BLOCK_BYTES):
            data, offsets = byte_view(batch["ids"])
            tokens = vocab_bc.value.take(data.view(ID_TYPE))
            if tokens.null_count:
                raise ValueError("some ids aren't in the vocabulary")
            yield batch.append_column(
                "decoded", concat_parts(tokens, offsets // ID_TYPE.itemsize)
            )

    return decode_batches


class _MergeTable(NamedTuple):
    """A vocabulary and a lookup table of every token pair that concatenates to another token."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_codes: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> _MergeTable:
        tokens = _tokens_by_id(ranks)
        pairs = sorted(
            (ranks[token[:split_at]] * len(tokens) + ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        pair_codes, pair_ranks = np.array(
            [*pairs, (len(tokens) ** 2, _NONE)], np.int64
        ).T
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, byte_ids, pair_codes.copy(), pair_ranks.astype(np.int32))

    def rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the rank of each pair's merged token, or ``_NONE`` if the pair cannot be merged."""
        codes = np.multiply(left, len(self.tokens), dtype=np.int64) + right
        indices = self.pair_codes.searchsorted(codes)
        return np.where(
            (self.pair_codes[indices] == codes) & (right != _NONE),
            self.pair_ranks[indices],
            _NONE,
        )


class _MergeState:
    """Words stored as linked lists of tokens, with an inverted index from merge rank to pending positions."""

    def __init__(self, words: pa.Array, merges: _MergeTable):
        data, offsets = byte_view(words)
        self.merges = merges
        # Insert a sentinel before, between and after the words.
        self.token = np.insert(merges.byte_ids[data], offsets, _NONE)
        self.gaps = offsets + np.arange(len(offsets))
        self.after = np.arange(1, len(self.token) + 1, dtype=np.int32)
        self.before = self.after - 2
        self.awaited = np.full(len(self.token), _NONE, np.int32)
        self.places: dict[int, list[np.ndarray]] = {}
        self.ranks_due: list[int] = []
        self._index(np.flatnonzero(self.token != _NONE).astype(np.int32))

    def run(self) -> pa.Array:
        """Apply all merges and return the packed ids of each word."""
        while self.ranks_due:
            rank = heapq.heappop(self.ranks_due)
            positions = np.concatenate(self.places.pop(rank))
            positions = np.sort(positions[self.awaited[positions] == rank])
            if len(positions):
                self._merge(rank, self._ready(rank, positions))
        token_positions = np.flatnonzero(self.token != _NONE)
        return binary_array(
            self.token[token_positions].astype(ID_TYPE),
            token_positions.searchsorted(self.gaps),
        )

    def _index(self, positions: np.ndarray) -> None:
        """Index the pairs that start at these positions, invalidating their previous entries."""
        self.awaited[positions] = ranks = self.merges.rank(
            self.token[positions], self.token[self.after[positions]]
        )
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        for start, stop in pairwise(run_bounds(ranks).tolist()):
            if ranks[start] != _NONE:
                self._file(int(ranks[start]), positions[start:stop])

    def _file(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self.places:
            heapq.heappush(self.ranks_due, rank)
        self.places.setdefault(rank, []).append(positions)

    def _ready(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the positions that can be merged in bulk with the same result as merging left to right.

        Where pairs overlap, every other one is merged. A merge can also create a lower-ranked pair, which
        takes priority, so the remaining positions in that word are requeued.
        """
        if len(positions) == 1:
            return positions
        indices = np.arange(len(positions))
        overlaps = np.append(False, self.after[positions[:-1]] == positions[1:])
        candidates = positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]
        successors = self.after[self.after[candidates]]
        left = np.where(
            np.append(False, successors[:-1] == candidates[1:]),
            rank,
            self.token[self.before[candidates]],
        )
        new_ranks = np.stack(
            [
                self.merges.rank(left, rank),
                self.merges.rank(rank, self.token[successors]),
            ]
        )
        preempting = candidates[((new_ranks != _NONE) & (new_ranks < rank)).any(axis=0)]
        if not len(preempting):
            return candidates
        word_starts = self.gaps[self.gaps.searchsorted(positions) - 1]
        deferred = positions[
            preempting.searchsorted(positions) > preempting.searchsorted(word_starts)
        ]
        self._file(rank, deferred)
        return np.setdiff1d(candidates, deferred, assume_unique=True)

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right = self.after[positions]
        self.token[positions] = rank
        self.token[right] = self.awaited[right] = _NONE
        self.after[positions] = self.after[right]
        self.before[self.after[positions]] = positions
        predecessors = self.before[positions]
        self._index(
            np.concatenate(
                [
                    positions,
                    predecessors[predecessors != np.append(_NONE, positions[:-1])],
                ]
            )
        )


def _encode_words(words: pa.Array, merges: _MergeTable) -> pa.Array:
    """Return the packed ids of each word. Pre-tokens that are already in the vocabulary skip merging."""
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    pretokens = pa.array(
        map(pretokenize, words.to_pylist()), pa.list_(pa.binary()), size=len(words)
    )
    dict_encoded = pretokens.flatten().dictionary_encode()
    vocab_ids = pc.index_in(dict_encoded.dictionary, merges.tokens)
    single_token_ids = binary_array(
        vocab_ids.fill_null(0).to_numpy().astype(ID_TYPE), np.arange(len(vocab_ids) + 1)
    )
    merged_ids = _MergeState(
        pc.if_else(vocab_ids.is_null(), dict_encoded.dictionary, b""), merges
    ).run()
    ids = pc.if_else(vocab_ids.is_null(), merged_ids, single_token_ids)
    return concat_parts(ids.take(dict_encoded.indices), pretokens.offsets.to_numpy())


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )
