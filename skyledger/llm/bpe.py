"""Byte-level BPE encoding and decoding using recursive DuckDB queries inside each Spark task.

Each task splits its texts into words and encodes each distinct word once. Words are exploded into one row per token
and joined to the merge table. Each iteration merges every word's leftmost lowest-ranked pair, until none remain.
Decoding joins token ids to their bytes and concatenates them with an ordered aggregation. No shuffle is required.

Token ids match tiktoken's output for the same rank file and split pattern, without special tokens.
"""

import base64
import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.support.columns import Arrays, map_column, text_or_empty
from skyledger.llm.support.texts import (
    Texts,
    lengths_to_offsets,
    group_indices,
    release_memory,
    iter_text_slices,
    chunk_ranges,
    string_array,
)
from skyledger.runtime.files import Location

# Pre-tokenization pattern that splits text into words, as defined by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row holds one token of a word and the next token. Merging the pair at a position drops its row and writes the
# merged token to the two adjacent rows.
CONTRACT_WORDS_SQL = """
WITH RECURSIVE state(word, position, token, following, settled) AS (
    SELECT word, position, token, following, false FROM byte_tokens
    UNION ALL
    SELECT
        word,
        CASE WHEN position > chosen THEN position - 1 ELSE position END,
        CASE WHEN position = chosen + 1 THEN merged ELSE token END,
        CASE WHEN position = chosen - 1 THEN merged ELSE following END,
        chosen IS NULL
    FROM state LEFT JOIN (
        SELECT word, (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS chosen
        FROM (
            SELECT word, min((merges.rank::BIGINT << 32) + position) AS best
            FROM state JOIN merges ON (token::BIGINT << 32) + following = merges.pair
            WHERE NOT settled
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT settled AND position IS DISTINCT FROM chosen
)
SELECT word, token FROM state WHERE settled ORDER BY word, position
"""

# A token can end partway through a multi-byte character, so token bytes are concatenated as hex strings.
CONCATENATE_TOKENS_SQL = """
SELECT sequence, count(*) AS known, unhex(string_agg(digits, '' ORDER BY position)) AS content
FROM sequence_tokens JOIN spellings USING (token)
GROUP BY sequence
"""

# Batch sizes: bytes of text whose words are deduplicated and encoded together, and token rows per query or result batch.
_TEXT_BYTES = 20 * 2**20
_TOKEN_ROWS = 2**18
# The query runs one iteration per merge and rewrites the word each time, so longer words use a heap instead.
_LONG_WORD_BYTES = 1024


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: `token` to `content`, and `pair` (two token ids packed into one integer) to merged `rank`."""

    tokens: pa.Table
    merges: pa.Table

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        merges = {
            (ranks[content[:split]] << 32) + ranks[content[split:]]: rank
            for content, rank in ranks.items()
            for split in range(1, len(content))
            if content[:split] in ranks and content[split:] in ranks
        }
        return cls(
            pa.table(
                {
                    "token": pa.array(ranks.values(), pa.int32()),
                    "content": pa.array(ranks, pa.large_binary()),
                }
            ),
            pa.table(
                {
                    "pair": pa.array(merges, pa.int64()),
                    "rank": pa.array(merges.values(), pa.int32()),
                }
            ),
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read a `.tiktoken` file from any Spark file system. Each line holds a token's Base64 bytes and its rank."""
        lines = [
            line.split()
            for line in Location(spark, path).read_text().splitlines()
            if line
        ]
        return cls.of({base64.b64decode(content): int(rank) for content, rank in lines})


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add an `ids` column with the token ids of each row's full text.

    Null and empty texts produce no tokens. Texts and words can be any length, and ties between pairs merge leftmost
    first. Duplicate rows are encoded identically, and empty input returns an empty DataFrame.
    """

    def encode_batch(tokenizer: _Tokenizer, texts: pa.Array) -> Iterator[Arrays]:
        return ({"ids": ids} for ids in tokenizer.encode(texts))

    return _map_with_tokenizer(
        docs, text_or_empty(text_col), "ids array<int>", vocabulary, encode_batch
    )


def decode(docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Add a binary `decoded` column: empty for a null or empty id array, null if any id is null or unknown."""

    def decode_batch(tokenizer: _Tokenizer, id_lists: pa.Array) -> Iterator[Arrays]:
        lengths = pc.list_value_length(id_lists).to_numpy()
        return (
            {"decoded": tokenizer.decode(id_lists[chunk])}
            for chunk in chunk_ranges(lengths, _TOKEN_ROWS)
        )

    ids_or_empty = F.coalesce(F.col(ids_col).cast("array<bigint>"), F.array())
    return _map_with_tokenizer(
        docs, ids_or_empty, "decoded binary", vocabulary, decode_batch
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Return the result of `encode` followed by `decode`, in a single pass through the Python worker."""

    def round_trip_batch(tokenizer: _Tokenizer, texts: pa.Array) -> Iterator[Arrays]:
        return (
            {"ids": ids, "decoded": tokenizer.decode(ids)}
            for ids in tokenizer.encode(texts)
        )

    return _map_with_tokenizer(
        docs,
        text_or_empty(text_col),
        "ids array<int>, decoded binary",
        vocabulary,
        round_trip_batch,
    )


class _Tokenizer:
    """Per-task tokenizer backed by an in-process DuckDB database that holds the vocabulary."""

    def __init__(self, database: duckdb.DuckDBPyConnection, vocabulary: Vocabulary):
        self._database = database
        self._vocabulary = vocabulary
        self._split = regex.compile(SPLIT_PATTERN).findall
        database.from_arrow(vocabulary.merges).create("merges")
        database.from_arrow(vocabulary.tokens).project(
            "token, hex(content) AS digits"
        ).create("spellings")
        self._byte_tokens = self._look_up(
            pa.array([bytes([byte]) for byte in range(256)])
        ).to_numpy()

    def encode(self, strings: pa.Array) -> Iterator[pa.Array]:
        """Yield the token ids of each text, in batches."""
        for _, texts in iter_text_slices(strings, _TEXT_BYTES):
            yield from self._encode_together(texts)
            release_memory()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).to_numpy()
        tokens = id_lists.flatten()
        columns = {
            "sequence": group_indices(lengths).astype(np.int32),
            "position": np.arange(len(tokens), dtype=np.int32),
        }
        result = self._query(
            CONCATENATE_TOKENS_SQL, "sequence_tokens", {**columns, "token": tokens}
        )
        complete = result.filter(
            result["known"].to_numpy() == lengths[result["sequence"].to_numpy()]
        )
        contents = dict(
            zip(complete["sequence"].to_pylist(), complete["content"].to_pylist())
        )
        return pa.array(
            [
                contents.get(row) if length else b""
                for row, length in enumerate(lengths)
            ],
            pa.binary(),
        )

    def _encode_together(self, texts: Texts) -> Iterator[pa.Array]:
        phrase_indices, phrases, text_offsets = _split_phrases(texts)
        release_memory()
        phrase_tokens = self._encode_phrases(phrases)
        for chunk in chunk_ranges(np.diff(texts.offsets), 2 * _TOKEN_ROWS):
            offsets = text_offsets[chunk.start : chunk.stop + 1]
            yield _concat_lists(
                phrase_tokens.take(
                    phrase_indices[offsets[0] : offsets[-1]].combine_chunks()
                ),
                offsets - offsets[0],
            )

    def _encode_phrases(self, phrases: pa.Array) -> pa.Array:
        words, counts = [], []
        for _, batch in iter_text_slices(phrases):
            word_lists = list(
                map(self._split, batch.strings.to_numpy(zero_copy_only=False))
            )
            words.append(pa.array(list(chain.from_iterable(word_lists)), pa.string()))
            counts.extend(map(len, word_lists))
        word_indices, words = _dictionary_encode(words)
        release_memory()
        return _concat_lists(
            self._encode_words(words).take(word_indices.combine_chunks()),
            lengths_to_offsets(counts),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. Words that are already in the vocabulary skip BPE merging."""
        token_ids = self._look_up(words)
        sizes = pc.binary_length(words).to_numpy()
        is_token = token_ids.is_valid().to_numpy(zero_copy_only=False)
        is_long = ~is_token & (sizes > _LONG_WORD_BYTES)
        in_vocab_idx, long_idx, short_idx = map(
            np.flatnonzero, (is_token, is_long, ~is_token & ~is_long)
        )
        parts = [
            _to_list_array(token_ids.drop_null(), np.arange(len(in_vocab_idx) + 1)),
            pa.array(
                map(self._contract_long, words.take(long_idx).to_pylist()),
                pa.list_(pa.int32()),
            ),
            *(
                self._contract(Texts(words.take(short_idx[chunk])))
                for chunk in chunk_ranges(sizes[short_idx], _TOKEN_ROWS)
            ),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.concatenate([in_vocab_idx, long_idx, short_idx]))
        )

    def _contract(self, words: Texts) -> pa.Array:
        word_idx = group_indices(np.diff(words.offsets)).astype(np.int32)
        positions = (np.arange(len(word_idx)) - words.offsets[word_idx]).astype(
            np.int32
        )
        tokens = self._byte_tokens[words.data]
        next_tokens = pa.array(np.roll(tokens, -1), mask=np.roll(positions, -1) == 0)
        columns = {
            "word": word_idx,
            "position": positions,
            "token": tokens,
            "following": next_tokens,
        }
        result = self._query(CONTRACT_WORDS_SQL, "byte_tokens", columns)
        return _to_list_array(
            result["token"].combine_chunks(),
            lengths_to_offsets(np.bincount(result["word"].to_numpy())),
        )

    def _contract_long(self, word: str) -> list[int]:
        """Apply the same merges as `_contract` in O(n log n), using a linked list of tokens and a heap of pairs."""
        tokens = [*self._byte_tokens[list(word.encode())].tolist(), None]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))

        def get_merge_rank(pos: int) -> int | None:
            is_pair = tokens[pos] is not None and tokens[next_pos[pos]] is not None
            return (
                self._merge_ranks.get((tokens[pos] << 32) + tokens[next_pos[pos]])
                if is_pair
                else None
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(tokens))
            if (rank := get_merge_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_merge_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = rank, None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_merge_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return [token for token in tokens if token is not None]

    @cached_property
    def _merge_ranks(self) -> dict[int, int]:
        return dict(
            zip(
                *(
                    column.to_numpy().tolist()
                    for column in self._vocabulary.merges.columns
                )
            )
        )

    def _look_up(self, contents: pa.Array) -> pa.Array:
        """Return the token id of each value, or null if it is not in the vocabulary."""
        tokens = self._vocabulary.tokens
        return (
            tokens["token"]
            .take(pc.index_in(contents.cast(pa.large_binary()), tokens["content"]))
            .combine_chunks()
        )

    def _query(self, statement: str, view_name: str, columns: Arrays) -> pa.Table:
        return (
            self._database.register(view_name, pa.table(columns))
            .sql(statement)
            .to_arrow_table()
        )


def _map_with_tokenizer(
    docs: DataFrame,
    source: Column,
    schema: str,
    vocabulary: Vocabulary,
    process_batch: Callable[[_Tokenizer, pa.Array], Iterator[Arrays]],
) -> DataFrame:
    def process_partition(batches: Iterator[pa.Array]) -> Iterator[Arrays]:
        # Each task has one core, and its queries are small enough that they never need to spill to disk.
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as database:
            tokenizer = _Tokenizer(database, vocabulary)
            for batch in batches:
                yield from process_batch(tokenizer, batch)

    return map_column(docs, source, schema, process_partition)


def _split_phrases(texts: Texts) -> tuple[pa.ChunkedArray, pa.Array, np.ndarray]:
    """Split texts into phrases and return their dictionary indices, the distinct phrases and per-text offsets.

    Texts are split before each space that follows a visible ASCII character. No `SPLIT_PATTERN` match or lookahead
    crosses such a boundary, so the pattern only needs to run on distinct phrases.
    """
    phrases, counts = [], []
    for _, batch in iter_text_slices(texts.strings):
        is_boundary = np.zeros(len(batch.data) + 1, bool)
        is_boundary[1:-1] = (batch.data[1:] == 0x20) & (
            batch.data[:-1].view(np.int8) > 0x20
        )
        is_boundary[batch.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        phrases.append(string_array(batch.data, boundaries).cast(pa.string()))
        counts.append(np.diff(np.searchsorted(boundaries, batch.offsets)))
    return *_dictionary_encode(phrases), lengths_to_offsets(np.concatenate(counts))


def _dictionary_encode(arrays: list[pa.Array]) -> tuple[pa.ChunkedArray, pa.Array]:
    """Dictionary-encode the string arrays, returning the indices and the dictionary of distinct values."""
    chunks = pa.chunked_array(arrays, pa.string()).dictionary_encode().chunks
    dictionary = chunks[-1].dictionary if chunks else pa.array([], pa.string())
    return pa.chunked_array([chunk.indices for chunk in chunks], pa.int32()), dictionary


def _to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _concat_lists(lists: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between consecutive offsets into one list per group."""
    return _to_list_array(lists.values, lists.offsets.to_numpy()[group_offsets])
