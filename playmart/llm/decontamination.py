"""Detect and remove training documents that overlap with a benchmark.

Each task splits its documents into shards, builds a word-level suffix array per shard, and searches it for every
suffix of every benchmark item. Documents are read once and never shuffled: the benchmark is distributed to the
executors as files of bounded size, which each task processes one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import spans
from playmart.llm.ragged import Ragged, distinct, lists_by_row, concat_ranges
from playmart.llm.suffix_array import SuffixArray
from playmart.llm.tasks import Fields, send_to_executors, with_computed_columns
from playmart.llm.words import LETTER_OR_DIGIT, Words, ascii_lower

NGRAM_SIZE = 10
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 4 << 20

_OVERLAP_SCHEMA = (
    "n_words long, item_ids array<string>, hit_spans array<struct<start: long, end: long>>,"
    " longest_match long, longest_match_start long"
)
_ITEM_OVERHEAD = 32
_SEPARATOR_CODE = -1


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items as a flat array of word codes, with ``_SEPARATOR_CODE`` after each item."""

    ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    items: np.ndarray
    # Minimum match length, in words, for each suffix to count as a hit.
    needed: np.ndarray
    window: int

    @classmethod
    def of(cls, block: pa.Table, window: int) -> _BenchmarkBlock:
        words, vocabulary = _encode_words(
            Ragged.of_bytes(block["text"].combine_chunks())
        )
        terminated = words.wrapped([], [_SEPARATOR_CODE])
        min_lengths = np.full(len(terminated.values), window, np.int32)
        min_lengths[terminated.offsets[:-1]] = np.minimum(words.lengths, window)
        codes = terminated.values.astype(np.int32)
        items = terminated.row_numbers().astype(np.int32)
        return cls(
            block["item_id"].combine_chunks(),
            vocabulary,
            codes,
            items,
            min_lengths,
            window,
        )

    def in_terms_of(self, vocabulary: pa.Array) -> np.ndarray:
        code_map = (
            pc.index_in(self.vocabulary, value_set=vocabulary)
            .fill_null(_SEPARATOR_CODE)
            .to_numpy()
        )
        return np.append(code_map, _SEPARATOR_CODE)[self.codes]


@dataclass(frozen=True)
class _Benchmark:
    """Task-side iterable of benchmark blocks. The first block, usually the only one, is cached in memory."""

    files: list[str]
    window: int

    @classmethod
    def send(cls, benchmark: DataFrame, window: int, block_bytes: int) -> _Benchmark:
        """Send deduplicated items to the executors, hash-partitioned into blocks of up to roughly ``block_bytes``."""
        items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
            F.col("text") != ""
        )
        size = items.agg(F.sum(F.octet_length("text") + _ITEM_OVERHEAD)).first()[0] or 1
        return cls(
            send_to_executors(
                items.repartition(-(-size // block_bytes), "item_id", "text").distinct()
            ),
            window,
        )

    def __iter__(self) -> Iterator[_BenchmarkBlock]:
        yield from self._kept
        yield from map(self._load, self.files[1:])

    @cached_property
    def _kept(self) -> list[_BenchmarkBlock]:
        return [self._load(file) for file in self.files[:1]]

    def _load(self, file: str) -> _BenchmarkBlock:
        return _BenchmarkBlock.of(
            pq.ParquetFile(SparkFiles.get(file)).read(use_threads=False), self.window
        )


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the (item_id, text) rows of ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A verbatim match counts
    if it has at least ``window`` words or covers an entire shorter item. Adds ``n_words``; ``hit_spans``, the
    matched ranges of word positions; their total length ``n_hit``; ``item_ids``, the distinct ids of the matched
    items as sorted strings; and the length and start position of the ``longest_match`` (0 and null if none).

    Null or empty documents and items have no words and never match. An empty benchmark matches nothing. An item
    with a null id can match but is omitted from ``item_ids``. Rows are evaluated independently, regardless of id,
    and never split across shards. ``block_bytes`` and ``shard_bytes`` bound task memory and don't affect the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    search = partial(_search_shard, _Benchmark.send(benchmark, window, block_bytes))
    overlap = with_computed_columns(
        docs,
        F.col("text"),
        search,
        _OVERLAP_SCHEMA,
        chunk_bytes=shard_bytes,
        chunk_rows=shard_bytes,
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    return overlap.withColumns(
        {"item_ids": item_ids, "n_hit": spans.total_length(F.col("hit_spans"))}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE
) -> DataFrame:
    """Return the rows for which ``with_benchmark_overlap`` finds no match, unchanged."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    return (
        with_benchmark_overlap(packed, benchmark, window)
        .filter(F.col("n_hit") == 0)
        .select("row.*")
    )


def _encode_words(texts: Ragged) -> tuple[Ragged, pa.Array]:
    return Words.of(ascii_lower(texts), LETTER_OR_DIGIT).coded()


def _search_shard(benchmark: _Benchmark, texts: Ragged) -> Fields:
    words, vocabulary = _encode_words(texts)
    # End each document with a unique sentinel so that matches can't cross document boundaries.
    shard = words.wrapped([], [0])
    shard.values[shard.offsets[1:] - 1] = len(vocabulary) + np.arange(len(shard))
    index = SuffixArray(shard.values)
    word_to_doc = shard.row_numbers()
    longest = np.zeros(len(word_to_doc), np.int64)
    docs = np.empty(0, np.int64)
    item_ids = pa.array([], pa.string())
    for block in benchmark:
        match_lengths, matched_docs, items = _search_block(
            block, index, vocabulary, word_to_doc
        )
        longest = np.maximum(longest, match_lengths)
        docs = np.concatenate([docs, matched_docs])
        item_ids = pa.concat_arrays([item_ids, block.ids.take(items)])
    order = np.argsort(docs)
    fields = {
        "n_words": words.lengths,
        "item_ids": lists_by_row(docs[order], item_ids.take(order), len(texts)),
    }
    return fields | _summarize_matches(Ragged(longest, shard.offsets), word_to_doc)


def _search_block(
    block: _BenchmarkBlock,
    index: SuffixArray,
    vocabulary: pa.Array,
    word_to_doc: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the longest match length starting at each word, and the document and item indices of matching pairs."""
    match_lengths = np.zeros(len(word_to_doc), np.int64)
    doc_item_pairs = [np.empty(0, np.int64)]
    length, bounds = 0, np.empty(0, np.int64)
    for length, starts, lows, highs in index.search(
        block.in_terms_of(vocabulary), block.window
    ):
        hits = np.flatnonzero(block.needed[starts] <= length)
        # Suffixes with a common prefix map to the same suffix array range, so deduplicate the ranges.
        range_starts, first_hits, phrases = np.unique(
            lows[hits], return_index=True, return_inverse=True
        )
        range_ends = highs[hits[first_hits]]
        prev_bounds = bounds
        bounds = np.concatenate([range_starts, range_ends])
        # Visit a position only when its match first qualifies and when it ends, not at every length in between.
        match_lengths[index.places_between(prev_bounds, bounds)] = length - 1
        if length <= block.window and len(hits):
            docs_by_phrase = Ragged.of_lengths(
                word_to_doc[index.places_between(bounds)], range_ends - range_starts
            )
            doc_item_pairs.append(
                _find_doc_item_pairs(docs_by_phrase, phrases, block.items[starts[hits]])
            )
    match_lengths[index.places_between(bounds)] = length
    return match_lengths, *np.divmod(distinct(np.concatenate(doc_item_pairs)), 2**32)


def _find_doc_item_pairs(
    docs_by_phrase: Ragged, phrases: np.ndarray, items: np.ndarray
) -> np.ndarray:
    """Join documents to items on phrase, packing each pair into one integer. Both sides are deduplicated first."""
    doc_phrases, docs = np.divmod(
        distinct(docs_by_phrase.row_numbers() << 32 | docs_by_phrase.values), 2**32
    )
    phrases, items = np.divmod(distinct(phrases << 32 | items), 2**32)
    starts = np.searchsorted(doc_phrases, phrases)
    counts = np.searchsorted(doc_phrases, phrases, "right") - starts
    return docs[concat_ranges(starts, counts)] << 32 | np.repeat(items, counts)


def _summarize_matches(match_lengths: Ragged, word_to_doc: np.ndarray) -> Fields:
    """Compute each document's merged spans and longest match from the match length starting at each word."""
    starts = np.flatnonzero(match_lengths.values)
    lengths = match_lengths.values[starts]
    docs = word_to_doc[starts]
    offsets = match_lengths.offsets[docs]
    max_ends = np.maximum.accumulate(starts + lengths)
    is_start = starts > np.concatenate([[-1], max_ends])[:-1]
    is_end = np.roll(is_start, -1)
    merged = pa.StructArray.from_arrays(
        [(starts - offsets)[is_start], (max_ends - offsets)[is_end]], ["start", "end"]
    )
    by_length = np.argsort(-lengths, kind="stable")
    best = by_length[np.unique(docs[by_length], return_index=True)[1]]
    longest, longest_start = np.zeros((2, len(match_lengths)), np.int64)
    longest[docs[best]], longest_start[docs[best]] = (
        lengths[best],
        (starts - offsets)[best],
    )
    return {
        "hit_spans": lists_by_row(docs[is_start], merged, len(match_lengths)),
        "longest_match": longest,
        "longest_match_start": pa.array(longest_start, mask=longest == 0),
    }
