"""SimHash near-duplicate detection: texts are linked when their fingerprints are within a small Hamming distance."""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.hamming import PART_SIZE, find_spanning_edges
from playmart.llm.ragged import Ragged, concat_ranges
from playmart.llm.tasks import Fields, temp_column_name, with_computed_columns
from playmart.llm.words import NOT_SPACE, SPACE, Words, ascii_lower
from playmart.operators.components import connected_components
from playmart.operators.skew import skew_join
from playmart.storage import materialize

SHINGLE_WORDS = 4
RADIUS = 4

_SEED = 42
_SHINGLES_PER_PASS = 1 << 18
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a ``fingerprint`` column with the 64-bit SimHash of each full text.

    Text is ASCII-lowercased and split on ASCII whitespace. Every shingle of ``shingle_words`` words is hashed with
    XXH64, including duplicates. A bit is set if it is set in more than half of the hashes. A text with fewer words
    is a single shingle, and one with no words, such as a null text, has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return with_computed_columns(
        docs,
        F.col("text"),
        partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row, including duplicates. Empty input yields no rows.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the smallest id in the
    connected component. Rows with a null id still connect other rows, and a component with only null ids has a null
    ``component_id``. Exact duplicates share a fingerprint, which is searched only once.
    """
    fingerprints = materialize(
        with_fingerprint(docs, shingle_words).select("doc_id", "fingerprint")
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("rows")
        )
    )
    clustered = materialize(
        _with_component(nodes, radius, part_size).filter(
            F.col("linked") | (F.col("rows") > 1)
        )
    )
    component_ids = clustered.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    assignments = materialize(
        skew_join(clustered, component_ids, "component").select(
            "fingerprint", "component_id"
        )
    )
    joined = skew_join(fingerprints, assignments, "fingerprint", "left")
    return joined.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster as defined by ``cluster_near_duplicates``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a digest of the text. Among
    rows with the same id and text, an arbitrary one is kept.
    """
    key = temp_column_name()
    keyed = docs.withColumn(
        key, F.unhex(F.md5(F.concat_ws(":", "doc_id", F.lit(""), "text")))
    )
    fingerprints = with_fingerprint(keyed.select("doc_id", "text", key), shingle_words)
    key_counts = fingerprints.groupBy("fingerprint", "doc_id", key).agg(
        F.count("*").alias("repeats")
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", key, "repeats"
    )
    nodes = materialize(
        key_counts.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    clusters = (
        _with_component(nodes, radius, PART_SIZE)
        .groupBy("component")
        .agg(F.min("first").alias("first"))
    )
    canonical_keys = materialize(
        clusters.select(F.col("first")[key].alias(key), "first.repeats")
    )
    deduplicated = keyed.join(
        canonical_keys.filter(F.col("repeats") == 1).select(key), key, "left_semi"
    )
    duplicate_keys = canonical_keys.filter(F.col("repeats") > 1).select(key)
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed.join(duplicate_keys, key, "left_semi").dropDuplicates([key])
        )
    return deduplicated.drop(key)


def _with_component(nodes: DataFrame, radius: int, part_size: int) -> DataFrame:
    """Add a ``linked`` flag and ``component``, the smallest connected fingerprint, to each distinct fingerprint."""
    edges = find_spanning_edges(nodes.select("fingerprint"), radius, part_size)
    components = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    joined = nodes.join(components, "fingerprint", "left").withColumn(
        "linked", F.col("component").isNotNull()
    )
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))


def _compute_fingerprints(shingle_words: int, texts: Ragged) -> Fields:
    words = Words.of(ascii_lower(texts), NOT_SPACE)
    delimited = words.spelled.wrapped([], [SPACE])
    buffer = delimited.values.tobytes()
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    starts = delimited.offsets[first_words]
    ends = (
        delimited.offsets[
            np.minimum(first_words + shingle_words, words.offsets[text_indices + 1])
        ]
        - 1
    )
    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(starts), _SHINGLES_PER_PASS):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_PASS)
        shingles = [
            buffer[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
        )
        # Building a histogram of byte values per text takes an eighth of the work of counting each bit.
        for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            byte_counts = np.bincount(
                text_indices[batch] * 256 + values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += byte_counts.reshape(-1, 256) @ _BYTE_TO_BITS
    bits = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return {"fingerprint": np.packbits(bits, bitorder="little").view("<i8")}
