"""Vectorized processing of Arrow text batches on executors, in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 2 << 20


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare text for Arrow, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of about ``max_bytes`` each, without splitting any text."""
    end_offsets = pc.binary_length(texts).to_numpy().cumsum(dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into smaller batches based on the byte size of the ``text`` column."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            yield batch[rows]


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to sanitized texts as an Arrow UDF, in slices of about ``max_bytes``."""

    @arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in slice_by_bytes(texts, max_bytes)]
        )

    return process_batch(sanitize_text(text))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def unnest(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into their values and zero-based offsets."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def distinct_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and offsets."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' contiguous bytes, and their offsets."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of ``strings_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ascending ``sorted_keys``, or -1 if not found."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    positions = np.searchsorted(sorted_keys, values).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[positions] == values, positions, -1)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, dictionary-encoded so that each distinct word is processed only once.

    The words of text ``i`` are ``vocabulary`` indexed by ``codes[offsets[i]:offsets[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Words":
        """Dictionary-encode lists of strings, dropping empty strings."""
        encoded = pc.dictionary_encode(lists.flatten())
        codes = encoded.indices.to_numpy()
        offsets = lists.offsets.to_numpy()
        non_empty = codes != pc.index(encoded.dictionary, "").as_py()
        return cls(
            encoded.dictionary,
            codes[non_empty],
            lengths_to_offsets(non_empty)[offsets - offsets[0]],
        )

    @classmethod
    def cut(cls, texts: pa.Array, split_table: np.ndarray) -> "Words":
        """Split texts losslessly between adjacent bytes whose pair is set in ``split_table``."""
        data, offsets = strings_to_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = split_table.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = pc.dictionary_encode(bytes_to_strings(data, boundaries))
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Tokenize each text into lowercase alphabetic words."""
        tokens = cls.of(pc.ascii_split_whitespace(texts))
        lowered = pc.utf8_lower(tokens.vocabulary)
        non_alpha = pc.invert(pc.utf8_is_alpha(lowered))
        cleaned = pc.replace_substring_regex(
            lowered.filter(non_alpha), r"[^\p{L}\p{M}]+", " "
        )
        words = cls.of(
            pc.ascii_split_whitespace(pc.replace_with_mask(lowered, non_alpha, cleaned))
        )
        expansions = pa.ListArray.from_arrays(words.offsets, words.codes)
        return cls(words.vocabulary, *unnest(tokens.expand(expansions)))

    def expand(self, expansions: pa.ListArray) -> pa.ListArray:
        """Replace each word with its list in ``expansions``, which is in vocabulary order."""
        expanded = expansions.take(self.codes)
        return pa.ListArray.from_arrays(
            expanded.offsets.take(self.offsets), expanded.values
        )
