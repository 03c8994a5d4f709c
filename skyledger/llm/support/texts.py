"""Vectorized text operations that process many texts in contiguous arrays instead of looping over words."""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

# Intermediate arrays are tens of times larger than the input text. This slice size keeps them in the CPU cache.
_SLICE_BYTES = 2**19
# Fixed overhead added to each row's size, which bounds the number of rows per slice.
_ROW_BYTES = 256
# A task aggregates its partial counts once it buffers this many rows, and flushes them if at least half as many remain.
_TALLY_ROWS = 2**20
# Matches the seed of Spark's built-in xxhash64.
_HASH_SEED = 42
# Fibonacci hashing multiplier: an odd number near 2^64 / golden ratio, which mixes its input into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of 8-byte blocks that MinHash reads from the start of each word.
_WINDOW_BLOCKS = 3


class CharClass(IntEnum):
    """Character classes. Letters come first, then the other characters that can be part of a word."""

    LOWER, UPPER, CASELESS, MARK, DIGIT, SPACE, PUNCTUATION, EMPHASIS, SYMBOL, OTHER = (
        range(10)
    )


# Keyed by Unicode general category, falling back to its first letter.
_CLASS_BY_CATEGORY = {
    "Ll": CharClass.LOWER,
    "Lu": CharClass.UPPER,
    "Lt": CharClass.UPPER,
    "L": CharClass.CASELESS,
    "M": CharClass.MARK,
    "N": CharClass.DIGIT,
    "Z": CharClass.SPACE,
    "P": CharClass.PUNCTUATION,
    "S": CharClass.SYMBOL,
    "C": CharClass.OTHER,
}
# Overrides for characters whose use in prose differs from their Unicode category.
_CLASS_BY_CHARACTERS = {
    "\t\n\v\f\r": CharClass.SPACE,
    "!?¡¿": CharClass.EMPHASIS,
    "#%&*@\\_{}": CharClass.SYMBOL,
    "\ufffd": CharClass.OTHER,
}


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts: the words in order, their byte ranges and the word count per text."""

    strings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return group_indices(self.per_text)


class Texts:
    """A view of a non-null Arrow string array as UTF-8 bytes or code points."""

    def __init__(self, strings: pa.Array):
        self.strings = strings.cast(pa.large_string())
        _, offsets, data = self.strings.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(strings) + 1, self.strings.offset * 8
        )
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.offsets = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.strings)

    @cached_property
    def code_points(self) -> np.ndarray:
        return np.frombuffer(str(self.data, "utf-8").encode("utf-32-le"), "<u4")

    @cached_property
    def char_offsets(self) -> np.ndarray:
        """The start offset of each text in code points, followed by the end offset of the last text."""
        return self.offsets - np.searchsorted(self._continuation_bytes, self.offsets)

    @cached_property
    def kinds(self) -> np.ndarray:
        """The `CharClass` of each code point."""
        return _char_class_table().take(self.code_points)

    def kind_counts(self) -> np.ndarray:
        """Return a matrix of character counts with one row per text and one column per `CharClass`."""
        flat_idx = (
            group_indices(np.diff(self.char_offsets)) * len(CharClass) + self.kinds
        )
        return np.bincount(flat_idx, minlength=len(self) * len(CharClass)).reshape(
            -1, len(CharClass)
        )

    def per_byte(self, per_char: np.ndarray) -> np.ndarray:
        """Repeat each character's value once for each of its UTF-8 bytes."""
        next_char_idx = self._continuation_bytes - np.arange(
            len(self._continuation_bytes)
        )
        return np.insert(per_char, next_char_idx, per_char[next_char_idx - 1])

    def is_blank(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes (0x20 and 0x09 to 0x0D)."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        """Tokenize into maximal runs of the bytes in `word_mask`. By default, split on ASCII whitespace."""
        word_mask = ~self.is_blank() if word_mask is None else word_mask
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        strings = string_array(self.data[word_mask], lengths_to_offsets(ends - starts))
        return Words(
            strings, starts, ends, np.diff(np.searchsorted(starts, self.offsets))
        )

    def translate(self, table: bytes) -> "Texts":
        """Return the texts with ASCII bytes replaced according to a `bytes.maketrans` table."""
        return Texts(string_array(self.data.tobytes().translate(table), self.offsets))

    def shingle_hashes(self, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the XXH64 hash and text index of each shingle of `shingle_words` space-joined words.

        A text with fewer words forms a single shingle, and a text without words has none.
        """
        words = self.words()
        bounds = lengths_to_offsets(words.ends - words.starts)
        joined = np.insert(Texts(words.strings).data, bounds[1:], 0x20).tobytes()
        bounds += np.arange(len(bounds))
        widths = np.minimum(words.per_text, shingle_words)[words.owner]
        start_idx = np.flatnonzero(
            np.arange(len(widths)) + widths <= np.cumsum(words.per_text)[words.owner]
        )
        spans = map(
            slice,
            bounds[start_idx].tolist(),
            (bounds[start_idx + widths[start_idx]] - 1).tolist(),
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(_HASH_SEED)
        )
        return np.fromiter(hashes, np.uint64, len(start_idx)), words.owner[start_idx]

    def min_hashes(self, words: Words, seed: int = 0) -> np.ndarray:
        """Return each text's MinHash over byte windows starting at each word. Near-duplicates usually share it."""
        padded = np.concatenate([self.data, np.zeros(8 * _WINDOW_BLOCKS, np.uint8)])
        blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        hashes = np.full(len(words.starts), seed, np.uint64)
        remaining_bytes = self.offsets[words.owner + 1] - words.starts
        for start in range(0, 8 * _WINDOW_BLOCKS, 8):
            # Shift out bytes past the end of the text so the next text does not affect the hash.
            excess_bits = np.clip(8 * (start + 8 - remaining_bytes), 0, 64).astype(
                np.uint64
            )
            hashes = (
                (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER
                + (blocks[words.starts + start] << excess_bits)
            ) * _HASH_MULTIPLIER
        min_values = np.full(len(self), np.iinfo(np.int64).max)
        np.minimum.at(min_values, words.owner, (hashes ^ (hashes >> 32)).view(np.int64))
        return min_values

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the group index of each item, given the lengths of consecutive groups."""
    return np.repeat(np.arange(len(lengths)), lengths)


def string_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values`, returning the indices and the dictionary of distinct values."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def chunk_ranges(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most `max_size`. An oversized item gets its own slice."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    strings: pa.Array, max_bytes: int = _SLICE_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Split a batch into chunks of about `max_bytes`, yielding each row slice and its texts. Texts are never split."""
    for row_slice in chunk_ranges(
        np.diff(Texts(strings).offsets) + _ROW_BYTES, max_bytes
    ):
        yield row_slice, Texts(strings[row_slice])


def combine_partial_counts(
    parts: Iterable[pa.Table], keys: list[str]
) -> Iterator[dict[str, pa.Array]]:
    """Pre-aggregate a task's partial counts by `keys` in bounded memory to reduce its output (a map-side combine)."""

    def sum_by_key(tables: list[pa.Table]) -> pa.Table:
        value_cols = [name for name in tables[0].column_names if name not in keys]
        sums = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([(name, "sum") for name in value_cols])
        )
        return sums.rename_columns({f"{name}_sum": name for name in value_cols}).select(
            tables[0].column_names
        )

    def iter_batches(table: pa.Table) -> Iterator[dict[str, pa.Array]]:
        return (
            dict(zip(batch.column_names, batch.columns)) for batch in table.to_batches()
        )

    buffered, num_rows = [], 0
    for part in parts:
        buffered.append(part)
        num_rows += len(part)
        if num_rows >= _TALLY_ROWS:
            buffered = [sum_by_key(buffered)]
            if len(buffered[0]) >= _TALLY_ROWS // 2:
                yield from iter_batches(buffered.pop())
            num_rows = sum(map(len, buffered))
    if buffered:
        yield from iter_batches(sum_by_key(buffered))


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Workers are reused across tasks and would otherwise retain peak memory."""
    pa.default_memory_pool().release_unused()


@cache
def _char_class_table() -> np.ndarray:
    get_class = cache(
        lambda category: _CLASS_BY_CATEGORY.get(
            category, _CLASS_BY_CATEGORY[category[0]]
        )
    )
    table = np.fromiter(
        map(get_class, map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))),
        np.uint8,
    )
    for characters, char_class in _CLASS_BY_CHARACTERS.items():
        table[list(map(ord, characters))] = char_class
    return table
