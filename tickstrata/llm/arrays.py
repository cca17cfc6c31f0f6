"""NumPy views of Arrow texts, and the ragged-array arithmetic that tasks do on them.

A ragged array is a flat array with *offsets*: item ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings or binaries without nulls. The bytes are not copied."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``utf8``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A ragged array as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets of items of these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of items of these sizes, the number of its item."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each start and size, joined."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Mark the first element of each run of equal values."""
    marks = np.ones(len(values), bool)
    marks[1:] = values[1:] != values[:-1]
    return marks


def get_run_offsets(marks: np.ndarray) -> np.ndarray:
    """The offsets of the runs that begin at the marks."""
    return np.append(np.flatnonzero(marks), len(marks))


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each item, zero for an empty one."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    totals[filled] = np.add.reduceat(values, offsets[filled])
    return totals


def iter_ragged_chunks(
    offsets: np.ndarray, size: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Walk a ragged array ``size`` elements at a time, giving the bounds and the offsets within them."""
    for low in range(0, offsets[-1], size):
        high = min(low + size, offsets[-1])
        yield low, high, np.clip(offsets, low, high) - low


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into unsigned 64-bit hashes."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a big-endian number, with zeros past the end."""
    return np.ndarray(
        len(data), ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words between ASCII white space; give the hashes and their offsets by text."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    apart = np.ones(len(data) + 1, bool)
    apart[1:-1] = inside[1:] != inside[:-1]
    apart[offsets] = True
    starts = np.flatnonzero(inside & apart[:-1])
    lengths = np.flatnonzero(inside & apart[1:]) + 1 - starts
    eights = read_uint64_windows(data)

    def limb(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        surplus_bits = (8 * np.maximum(8 - bytes_left, 0)).astype(np.uint64)
        return mix64(
            (eights[positions] >> surplus_bits)
            + bytes_left.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = limb(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    more = (lengths[long] - 1) // 8
    word = np.repeat(long, more)
    skipped = 8 * concat_ranges(1, more)
    hashes[long] += segment_sum(
        limb(starts[word] + skipped, lengths[word] - skipped), sizes_to_offsets(more)
    )
    return hashes, np.searchsorted(starts, offsets)
