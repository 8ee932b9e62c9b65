"""Compute word probabilities under a unigram subword model (Kudo, 2018).

A word can be segmented into vocabulary pieces in many ways. Each segmentation is a path through a
lattice, and the forward algorithm sums over all paths in log space. Runs on executors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa

WORD_START = b" "
END_OF_TEXT = b""

_BYTE_FALLBACK = 1e-8


@dataclass(frozen=True)
class Vocabulary:
    """Distinct subword pieces as UTF-8 bytes, with their natural-log probabilities.

    The first piece is the end-of-text token. The next 256 are the single bytes, so every word can
    be segmented.
    """

    pieces: Sequence[bytes]
    log_probs: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> Self:
        """Build a vocabulary from unnormalised weights. Missing bytes get a small fallback weight."""
        fallback_weight = _BYTE_FALLBACK * sum(weights.values())
        required_pieces = [END_OF_TEXT, *(bytes([byte]) for byte in range(256))]
        piece_weights = dict.fromkeys(required_pieces, fallback_weight) | weights
        weight_array = np.array(list(piece_weights.values()))
        return cls(list(piece_weights), np.log(weight_array / weight_array.sum()))

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> Self:
        """Load pieces and scores from a SentencePiece model, excluding pieces that span words.

        Unigram scores are log-probabilities. BPE scores are integers that only rank the pieces,
        so they are converted to probabilities using Zipf's law.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        scores = {}
        for piece_id in range(model.vocab_size()):
            piece = model.id_to_piece(piece_id).replace("\u2581", " ").encode()
            is_special = (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
            if not is_special and WORD_START not in piece[1:]:
                scores[piece] = model.get_score(piece_id)
        if all(score.is_integer() for score in scores.values()):
            ranked_pieces = sorted(scores, key=scores.get, reverse=True)
            return cls.of(
                {piece: 1 / rank for rank, piece in enumerate(ranked_pieces, 1)}
            )
        return cls.of({piece: float(np.exp(score)) for piece, score in scores.items()})

    def adapted(self, counts: np.ndarray, prior_weight: float) -> Self:
        """Re-estimate from ``counts``, smoothed by current probabilities times ``prior_weight``."""
        smoothed_counts = counts + prior_weight * np.exp(self.log_probs)
        return type(self)(self.pieces, np.log(smoothed_counts / smoothed_counts.sum()))


class _Edges(NamedTuple):
    """Lattice edges, each a piece spanning from a source byte offset to a later target offset."""

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray


class Lattice:
    """A trie of subword pieces that builds segmentation lattices for batches of words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._log_probs = vocabulary.log_probs
        # The root is node 0. Transitions are keyed by 256 * node + byte; the nth leads to node n + 1.
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in vocabulary.pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._branches = pd.Index(list(transitions), np.int64)
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def log_probs(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural-log probability. An empty word represents end-of-text."""
        data, starts, stops = _pack_words(words)
        forward = self._path_sums(self._edges(data, stops), starts, 0, len(data))
        return np.where(
            stops - starts > len(WORD_START), forward[stops], self._log_probs[0]
        )

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts from word ``counts`` with the forward-backward algorithm."""
        data, starts, stops = _pack_words(words)
        is_word = stops - starts > len(WORD_START)
        source, target, piece = edges = self._edges(data, stops)
        forward = self._path_sums(edges, starts, 0, len(data))
        log_scale = np.where(is_word, np.log(counts) - forward[stops], -np.inf)
        last_offset = len(data) - 1
        reversed_edges = _Edges(last_offset - target, last_offset - source, piece)
        backward = self._path_sums(
            reversed_edges, last_offset - stops[::-1], log_scale[::-1], len(data)
        )[::-1]
        edge_counts = np.exp(
            forward[source] + self._log_probs[piece] + backward[target]
        )
        piece_counts = np.bincount(piece, edge_counts, len(self._log_probs))
        piece_counts[0] = counts[~is_word].sum()
        return piece_counts

    def _edges(self, data: np.ndarray, stops: np.ndarray) -> _Edges:
        """Find every piece occurrence by traversing the trie from all byte offsets at once."""
        in_word = np.ones(len(data), bool)
        in_word[stops] = False
        source = offset = np.flatnonzero(in_word).astype(np.int32)
        node = np.zeros(len(offset), np.int64)
        edge_batches = [np.zeros((3, 0), np.int32)]
        while len(offset):
            node = self._branches.get_indexer(256 * node + data[offset]) + 1
            offset = offset + 1
            matched = np.flatnonzero(self._piece_at[node] > 0)
            edge_batches.append(
                np.stack(
                    [source[matched], offset[matched], self._piece_at[node[matched]]]
                )
            )
            active = np.flatnonzero((node > 0) & in_word[offset])
            source = source[active]
            offset = offset[active]
            node = node[active]
        return _Edges(*np.hstack(edge_batches))

    def _path_sums(
        self, edges: _Edges, starts: np.ndarray, initial: np.ndarray | float, size: int
    ) -> np.ndarray:
        """Return the log of the total weight of all paths to each offset from its word's start."""
        log_sums = np.full(size, -np.inf)
        log_sums[starts] = initial
        for source, target, piece in _iter_edges_by_end_offset(edges, starts, size):
            np.logaddexp.at(
                log_sums, target, log_sums.take(source) + self._log_probs.take(piece)
            )
        return log_sums


def _iter_edges_by_end_offset(
    edges: _Edges, starts: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield edges grouped by their end offset within the word, in ascending order."""
    word_start = np.repeat(starts, np.diff(starts, append=size))
    end_offset = edges.target - word_start[edges.target]
    order = np.argsort(
        end_offset.astype(np.min_scalar_type(end_offset.max(initial=0))), kind="stable"
    )
    source, target, piece = (values[order] for values in edges)
    for start, stop in pairwise(np.cumsum(np.bincount(end_offset))):
        yield source[start:stop], target[start:stop], piece[start:stop]


def _pack_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack words into one byte buffer and return it with their start and stop offsets.

    Each word is prefixed with ``WORD_START`` and followed by a null byte.
    """
    word_bytes = words.to_numpy(zero_copy_only=False)
    lengths = np.fromiter(map(len, word_bytes), np.int64, len(word_bytes)) + len(
        WORD_START
    )
    data = WORD_START + (b"\0" + WORD_START).join(word_bytes) + b"\0"
    stops = np.cumsum(lengths + 1) - 1
    return np.frombuffer(data, np.uint8, (lengths + 1).sum()), stops - lengths, stops
