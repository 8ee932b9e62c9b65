"""Vectorized tokenization and hashing of UTF-8 text with NumPy. Runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_PADDING = b" " * 8

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 0x7F for byte in range(256))


def not_space(data: bytes) -> np.ndarray:
    """Return a token mask that selects every byte except ASCII whitespace."""
    return np.frombuffer(data.translate(_NOT_SPACE), bool)


def alphanumeric(data: bytes) -> np.ndarray:
    """Return a token mask that selects ASCII letters, digits and all non-ASCII bytes."""
    return np.frombuffer(data.translate(_ALPHANUMERIC), bool)


def prose(data: bytes) -> np.ndarray:
    """Like :func:`alphanumeric`, but split on typographic symbols and keep 1,250.50 as one token."""
    raw = np.frombuffer(data, np.uint8)
    token_mask = alphanumeric(data).copy()
    latin1_starts = np.flatnonzero(raw == 0xC2)
    token_mask[latin1_starts[:, None] + np.arange(2)] = False
    lead_offsets = np.flatnonzero(raw == 0xE2)
    symbol_starts = lead_offsets[raw[lead_offsets + 1] <= 0x82]
    token_mask[symbol_starts[:, None] + np.arange(3)] = False
    separators = np.flatnonzero((raw == ord(".")) | (raw == ord(",")))
    token_mask[separators] = (raw[separators - 1] - ord("0") < 10) & (
        raw[separators + 1] - ord("0") < 10
    )
    return token_mask


class Spans:
    """Byte strings stored as slices of one buffer, which must extend eight bytes past the last."""

    def __init__(self, data: bytes, starts: np.ndarray, lengths: np.ndarray) -> None:
        self.data = data
        self.starts = starts
        self.lengths = lengths

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each string as a zero-padded little-endian integer."""
        return self._read(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full string."""
        acc = mix64(self.heads()) + self.lengths.view(np.uint64)
        long_indices = np.flatnonzero(self.lengths > 8)
        span_indices, block_indices = enumerate_runs(
            (self.lengths[long_indices] - 1) // 8
        )
        span_indices = long_indices[span_indices]
        offsets = 8 * block_indices + 8
        blocks = self._read(
            self.starts[span_indices] + offsets, self.lengths[span_indices] - offsets
        )
        np.add.at(
            acc,
            span_indices,
            mix64(mix64(blocks) + offsets.view(np.uint64) * _GOLDEN_GAMMA),
        )
        return mix64(acc)


class Words(Spans):
    """The tokens of a batch of texts, in order. Text ``i`` has tokens ``bounds[i]:bounds[i + 1]``.

    Null texts have no tokens. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self,
        texts: pa.Array,
        token_mask_fn: Callable[[bytes], np.ndarray],
        lower: bool = True,
    ) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *encoded, _PADDING])
        token_mask = token_mask_fn(data)
        self._edges = np.append(
            np.flatnonzero(token_mask[1:] != token_mask[:-1]) + 1, len(data)
        )
        starts = self._edges[:-1:2].copy()
        ends = self._edges[1::2]
        Spans.__init__(self, data.lower() if lower else data, starts, ends - starts)
        self.bounds = np.searchsorted(
            starts, np.cumsum([1, *(len(text) + 1 for text in encoded)])
        )
        self.counts = np.diff(self.bounds)

    def array(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        tokens_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        )
        return tokens_and_gaps.take(np.arange(0, len(tokens_and_gaps), 2))

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given token."""
        return np.searchsorted(self.bounds, token_indices, side="right") - 1


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash an Arrow array with :meth:`Spans.hashes`. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return Spans(bytes(data or b"") + _PADDING, offsets[:-1], np.diff(offsets)).hashes()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes along the last axis. Order-sensitive."""
    num_windows = max(hashes.shape[-1] - width + 1, 0)
    acc = hashes[..., :num_windows] + np.uint64(width)
    for offset in range(1, width):
        acc ^= acc >> 29
        acc *= _GOLDEN_GAMMA
        acc += hashes[..., offset : offset + num_windows]
    return mix64(acc)


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - (np.cumsum(lengths) - lengths)[run_indices],
    )


def lookup_indices(values: pa.Array | np.ndarray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def build_list_array(
    values: pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be sorted."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def chunks(
    batches: Iterable[pa.RecordBatch], size: int = 2**20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into about ``size`` bytes of text, to bound memory use."""
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        split_indices = (
            np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size)) + 1
        )
        for start, stop in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, stop - start)
    # Python workers are reused across tasks and would otherwise retain Arrow's unused pool memory.
    pa.default_memory_pool().release_unused()
