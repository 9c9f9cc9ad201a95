import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from playmart.llm import hamming
from playmart.llm.bit_slices import find_pairs_within_radius
from playmart.llm.hamming import build_key_masks, find_spanning_edges
from playmart.llm.queries import simhash_classes
from playmart.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpora import documents, edge_case_rows, generate_text, read_corpus_rows


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def partition(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_partition(hashes, radius=4):
    return partition(
        hashes,
        [
            (a, b)
            for a in hashes
            for b in hashes
            if ((a ^ b) % 2**64).bit_count() <= radius
        ],
    )


def reference_clusters(rows):
    hashes = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    clusters = reference_partition({fp for _, fp in hashes})
    with_ids = [(doc_id, fp) for doc_id, fp in hashes if doc_id is not None]
    return [
        (
            n,
            fp,
            min((m for m, other in with_ids if other in clusters[fp]), default=None),
        )
        for n, fp in hashes
    ]


def make_clustered_fingerprints(seed, n_centres, n_values, max_flips):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(n_centres)]
    flips = (rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(n_values))
    values = [rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in flips]
    return np.array(values, np.uint64).view(np.int64)


def make_chained_near_duplicates():
    """Build a chain of one-word edits whose endpoints match only transitively, plus edge cases and duplicates."""
    words, rows = generate_text(5, 400).split(), []
    for step in range(70):
        words[5 * step] = f"edit{step}"
        rows.append((None if step == 30 else 500 - step, " ".join(words)))
    return [
        *rows,
        *edge_case_rows(),
        *[
            (1000 + n, generate_text(6, 50).upper() if n % 2 else generate_text(6, 50))
            for n in range(60)
        ],
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_bit_sliced_comparison_matches_brute_force_within_each_bucket(radius):
    values = make_clustered_fingerprints(radius, 5, 2200, 6)
    bucket_ends = np.repeat([1, 64, 65, 200, 2200], [1, 63, 1, 135, 2000])
    actual = np.zeros((2200, 2200), int)
    for left, right in find_pairs_within_radius(values, bucket_ends, radius):
        np.add.at(actual, (left, right), 1)
    in_bucket = np.triu(np.arange(2200) < bucket_ends[:, None], 1)
    assert np.array_equal(
        actual,
        in_bucket
        & (np.bitwise_count((values ^ values[:, None]).view(np.uint64)) <= radius),
    )


@pytest.mark.parametrize(
    ("n_fingerprints", "n_keys"), [(0, 5), (10**7, 5), (10**9, 15), (10**11, 35)]
)
def test_fingerprints_at_hamming_distance_four_share_a_blocking_key(
    n_fingerprints, n_keys
):
    masks = build_key_masks(n_fingerprints, 4, 8192)
    rng = random.Random(0)
    assert len(masks) == n_keys
    for _ in range(2000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(difference & mask == 0 for mask in masks)


def test_skewed_buckets_are_split_across_tasks_and_preserve_connectivity(
    spark, as_if_large
):
    values = set(make_clustered_fingerprints(1, 2, 900, 7).tolist())
    edges = find_spanning_edges(
        make_df(spark, zip(values), fingerprint="bigint"), 4, part_size=20
    )
    edge_rows = edges.withColumn("task", F.spark_partition_id()).collect()
    assert partition(values, [edge[:2] for edge in edge_rows]) == reference_partition(
        values
    )
    edges_per_task = Counter(edge.task for edge in edge_rows).values()
    assert max(edges_per_task) < min(len(values), len(edge_rows) / 4)


def test_oversized_bucket_is_rekeyed_to_limit_replication_across_tiles(
    spark, monkeypatch
):
    shared_bits = build_key_masks(0, 4, 1)[0]
    values = set((make_clustered_fingerprints(2, 500, 1500, 4) | shared_bits).tolist())
    counts, tile_fn = [], hamming._tiled
    monkeypatch.setattr(
        hamming,
        "_tiled",
        lambda members: counts.append(tile_fn(members).count()) or tile_fn(members),
    )
    edges = find_spanning_edges(
        make_df(spark, zip(values), fingerprint="bigint"), 4, part_size=10
    )
    assert partition(values, edges.collect()) == reference_partition(values)
    assert sum(counts) < 10 * len(values)


def test_clusters_match_brute_force_on_chains_duplicates_and_edge_cases(
    spark, as_if_large
):
    clusters = cluster_near_duplicates(
        documents(spark, make_chained_near_duplicates())
    ).collect()
    assert_rows(
        [(n, fp % 2**64, cluster_id) for n, fp, cluster_id in clusters],
        reference_clusters(make_chained_near_duplicates()),
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    expected = reference_clusters(
        read_corpus_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows(
        simhash_classes(spark, sample_dir),
        [(n, f"{fp:016x}", cluster_id) for n, fp, cluster_id in expected],
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = documents(spark, make_chained_near_duplicates())
    expected = reference_clusters(make_chained_near_duplicates())
    clusters = reference_partition({fp for _, fp, _ in expected})
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    actual = [
        (row.doc_id, clusters[reference_fingerprint(row.text)], row.fingerprint)
        for row in deduped.collect()
    ]
    assert_rows(
        actual, {(cluster_id, clusters[fp], "extra") for _, fp, cluster_id in expected}
    )
