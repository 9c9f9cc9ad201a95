"""Binary token shards stored in training order, so that a trainer can read them sequentially.

Documents are tokenized, sorted by a keyed hash and packed into fixed-length sequences. A keyed Feistel permutation
assigns each sequence a slot (its position in training order), and each slot range becomes one file of fixed-size
records. A slot's file and offset can be computed directly, so resuming a run requires only a slot number.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.byte_pairs import BytePairTokenizer
from playmart.llm.feistel import FeistelPermutation
from playmart.llm.files import MAX_READ, open_file, publishing, read_ranges
from playmart.llm.ragged import Ragged, concat_ranges
from playmart.llm.tasks import map_batches, map_records
from playmart.operators.ordered import RunningTotal, scan_in_slices
from playmart.session import shuffle_partitions
from playmart.storage import Folder, scratch_folder

_MANIFEST_FILE = "manifest.json"
_INDEX_SCHEMA = "slot long, sequence long, shard int, file string, offset long, n_tokens int, doc_ids array<long>, crc32 long"
_SPOOL_SCHEMA = "doc_id long, turn long, n_tokens long, file string, offset long, length long, first long"
_FRAGMENT_SCHEMA = "slot long, position int, doc_id long, tokens binary"
_FRAME_ADDRESS_COLUMNS = ("file", "offset", "length")
_FRAME_TEXT_BYTES = 4 << 20
_FRAME_DOCS = 8192
_FRAME_COMPRESSION_LEVEL = 7
_FRAGMENT_COMPRESSION_LEVEL = 6
_COMPRESSION_DICT_BYTES = 512 << 10
_DOCS_PER_SLICE = 4096
_MAX_SLICE_BITS = 20


@dataclass(frozen=True)
class ShardLayout:
    """Metadata required to read a folder of shards."""

    tokenizer: str
    dtype: str
    end_id: int
    key: str
    sequence_length: int
    sequences_per_shard: int
    n_tokens: int

    @classmethod
    def of(cls, folder: str) -> ShardLayout:
        with open_file(f"{folder}/{_MANIFEST_FILE}") as manifest:
            return cls(**json.loads(manifest.read()))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def permutation(self) -> FeistelPermutation:
        """Return the permutation that maps sequence numbers to slots."""
        return FeistelPermutation(self.n_sequences, self.key)


def write_training_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: BytePairTokenizer,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
) -> ShardLayout:
    """Write the shards, a Parquet index with one row per slot, and finally a manifest to a new folder.

    Output depends only on the rows and arguments, not on partitioning, so task retries are idempotent. Every row is
    included, even duplicates, and is terminated by the end token. Null or empty text produces only that token.
    Long texts span as many sequences as needed. Only the last sequence is padded, using end tokens.
    Null ids are preserved in the index, and empty input produces no shards.
    """
    if min(sequence_length, sequences_per_shard) < 1:
        raise ValueError("sequence_length and sequences_per_shard must be positive")
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{target.path} is not empty")
    target.create()
    with scratch_folder(spark, "tokens") as spool:
        sort_key = F.xxhash64(F.lit(key), "doc_id", "text")
        texts_df = docs.select(
            F.col("doc_id").cast("long"), sort_key.alias("turn"), "text"
        )
        tokenize_fn = partial(
            _spool_tokens, spark.sparkContext.broadcast(tokenizer), spool.path
        )
        spooled_df = spool.keep(map_batches(texts_df, tokenize_fn, _SPOOL_SCHEMA))
        sample_frame = F.min_by(F.struct(*_FRAME_ADDRESS_COLUMNS), "turn")
        n_docs, n_tokens, address = spooled_df.agg(
            F.count("*"), F.sum("n_tokens"), sample_frame
        ).first()
        build_dict = partial(_build_compression_dict, spool.path, address)
        layout = ShardLayout(
            tokenizer.name,
            tokenizer.dtype,
            tokenizer.end_id,
            key,
            sequence_length,
            sequences_per_shard,
            n_tokens or 0,
        )
        partitioned_df = _with_end_offsets(spooled_df, n_docs).repartition(
            shuffle_partitions(spark), "file", "offset"
        )
        split_fn = partial(_split_into_fragments, layout, spool.path, build_dict)
        fragments_df = map_records(
            partitioned_df.sortWithinPartitions("file", "offset"),
            split_fn,
            _FRAGMENT_SCHEMA,
        )
        write_fn = partial(_write_shards, layout, target.path, build_dict)
        map_records(
            _partition_by_slot_range(fragments_df, layout), write_fn, _INDEX_SCHEMA
        ).write.parquet(f"{target.path}/index")
    target.write_text(_MANIFEST_FILE, json.dumps(asdict(layout)))
    return layout


def read_training_shards(
    spark: SparkSession, folder: str, first_slot: int = 0
) -> DataFrame:
    """Return the index rows from ``first_slot`` onward with their records as ``tokens``. Raises on a CRC mismatch."""
    folder = Folder(spark, folder).path
    index_df = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .filter(F.col("slot") >= first_slot)
    )
    ranges_df = index_df.withColumn("length", F.lit(ShardLayout.of(folder).stride))

    def fetch_records(entries: Iterator[dict]) -> Iterator[dict]:
        for entry, tokens in read_ranges(folder, entries):
            if zlib.crc32(tokens) != entry["crc32"]:
                raise ValueError(f"slot {entry['slot']} in {entry['file']} is damaged")
            yield entry | {"tokens": tokens}

    sorted_df = ranges_df.repartitionByRange(
        shuffle_partitions(spark), "slot"
    ).sortWithinPartitions("slot")
    return map_records(sorted_df, fetch_records, f"{_INDEX_SCHEMA}, tokens binary")


def stream_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Trainers can use this without Spark."""
    layout = ShardLayout.of(folder)
    if first_slot >= layout.n_sequences:
        return
    first_shard, n_skipped = divmod(first_slot, layout.sequences_per_shard)
    for shard in range(first_shard, layout.n_shards):
        with open_file(f"{folder}/{_shard_name(shard)}") as file:
            file.seek(n_skipped * layout.stride if shard == first_shard else 0)
            while block := file.read(max(MAX_READ // layout.stride, 1) * layout.stride):
                yield from np.frombuffer(block, layout.dtype).reshape(
                    -1, layout.sequence_length
                )


def _spool_tokens(
    tokenizer: Broadcast, spool: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and spool them to compressed frames, so that sorting shuffles only their addresses."""
    file_name = f"{uuid4().hex}.zst"
    with publishing(f"{spool}/{file_name}") as file:
        for batch in batches:
            for texts in Ragged.of_bytes(batch["text"]).chunks(
                _FRAME_TEXT_BYTES, _FRAME_DOCS
            ):
                token_ids = tokenizer.value.encode(texts)
                frame = zstandard.compress(
                    token_ids.values.tobytes(), _FRAME_COMPRESSION_LEVEL
                )
                address = [
                    pa.repeat(value, len(token_ids))
                    for value in (file_name, file.tell(), len(frame))
                ]
                file.write(frame)
                docs, batch = batch.slice(0, len(token_ids)), batch.slice(
                    len(token_ids)
                )
                columns = [
                    docs["doc_id"],
                    docs["turn"],
                    token_ids.lengths,
                    *address,
                    token_ids.offsets[:-1],
                ]
                yield pa.record_batch(
                    columns,
                    ["doc_id", "turn", "n_tokens", "file", "offset", "length", "first"],
                )


def _with_end_offsets(spooled_df: DataFrame, n_docs: int) -> DataFrame:
    """Add each document's end offset in the token stream. Rows with equal sort keys have identical tokens."""
    slice_bits = min(max((n_docs // _DOCS_PER_SLICE).bit_length(), 12), _MAX_SLICE_BITS)
    slice_id = F.shiftright("turn", 64 - slice_bits)
    return scan_in_slices(
        spooled_df, [], ["turn", "doc_id"], slice_id, end=RunningTotal("n_tokens")
    )


def _read_frame(spool: str, file_name: str, offset: int, length: int) -> bytes:
    with open_file(f"{spool}/{file_name}") as file:
        return zstandard.decompress(file.read_at(length, offset))


def _build_compression_dict(
    spool: str, address: tuple | None
) -> zstandard.ZstdCompressionDict:
    """Build a zstd dictionary from a sample of corpus tokens, since fragments are too short to compress well alone."""
    tokens = _read_frame(spool, *address)[:_COMPRESSION_DICT_BYTES] if address else b""
    return zstandard.ZstdCompressionDict(tokens, zstandard.DICT_TYPE_RAWCONTENT)


def _split_into_fragments(
    layout: ShardLayout, spool: str, primer: Callable, docs: Iterator[dict]
) -> Iterator[dict]:
    """Split documents at sequence boundaries and assign each fragment to its slot."""
    permutation = layout.permutation()
    seq_len = layout.sequence_length
    compress = zstandard.ZstdCompressor(_FRAGMENT_COMPRESSION_LEVEL, primer()).compress
    for address, frame_group in groupby(docs, itemgetter(*_FRAME_ADDRESS_COLUMNS)):
        tokens = np.frombuffer(_read_frame(spool, *address), layout.dtype)
        frame_docs = list(frame_group)
        ends = np.array([doc["end"] for doc in frame_docs])
        starts = ends - [doc["n_tokens"] for doc in frame_docs]
        fragment_counts = (ends - 1) // seq_len - starts // seq_len + 1
        sequences = concat_ranges(starts // seq_len, fragment_counts)
        doc_indices = np.repeat(np.arange(len(frame_docs)), fragment_counts)
        for doc_index, sequence, slot in np.column_stack(
            [doc_indices, sequences, permutation.forward(sequences)]
        ).tolist():
            doc = frame_docs[doc_index]
            doc_start = doc["end"] - doc["n_tokens"]
            start = max(doc_start, sequence * seq_len)
            end = min(doc["end"], (sequence + 1) * seq_len)
            fragment = tokens[
                doc["first"] + start - doc_start : doc["first"] + end - doc_start
            ]
            yield {
                "slot": slot,
                "position": start % seq_len,
                "doc_id": doc["doc_id"],
                "tokens": compress(fragment),
            }


def _partition_by_slot_range(fragments: DataFrame, layout: ShardLayout) -> DataFrame:
    """Range-partition fragments on shard boundaries. Slots are dense and equally sized, so no sampling is needed."""
    shards_per_partition = max(
        -(-layout.n_shards // shuffle_partitions(fragments.sparkSession)), 1
    )
    partition_id = F.expr(
        f"slot div {shards_per_partition * layout.sequences_per_shard}"
    ).cast("int")
    n_partitions = max(-(-layout.n_shards // shards_per_partition), 1)
    return fragments.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "slot", "position"
    )


def _write_shards(
    layout: ShardLayout, folder: str, primer: Callable, fragments: Iterator[dict]
) -> Iterator[dict]:
    decompress = zstandard.ZstdDecompressor(primer()).decompress
    for shard, shard_group in groupby(
        fragments, lambda fragment: fragment["slot"] // layout.sequences_per_shard
    ):
        first_slot = shard * layout.sequences_per_shard
        slots = np.arange(
            first_slot, min(first_slot + layout.sequences_per_shard, layout.n_sequences)
        )
        sequences = layout.permutation().inverse(slots).tolist()
        with publishing(f"{folder}/{_shard_name(shard)}") as file:
            for slot, slot_group in groupby(shard_group, itemgetter("slot")):
                slot_fragments = list(slot_group)
                tokens = np.frombuffer(
                    b"".join(
                        decompress(fragment["tokens"]) for fragment in slot_fragments
                    ),
                    layout.dtype,
                )
                record = np.full(layout.sequence_length, layout.end_id, layout.dtype)
                record[: len(tokens)] = tokens
                yield {
                    "slot": slot,
                    "sequence": sequences[slot - first_slot],
                    "shard": shard,
                    "file": _shard_name(shard),
                    "offset": file.tell(),
                    "n_tokens": len(tokens),
                    "doc_ids": [fragment["doc_id"] for fragment in slot_fragments],
                    "crc32": zlib.crc32(record),
                }
                file.write(record.tobytes())


def _shard_name(shard: int) -> str:
    return f"shard-{shard:07d}.bin"
