import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from playmart.llm.sharding import assign_shards, pack
from tests.compare import assert_rows
from tests.llm.corpora import documents, edge_case_rows, generate_text


def relative_shard_loads(assignments, n_shards):
    """Return each shard's byte, token and row counts relative to the mean, asserting that slots are contiguous."""
    totals = np.zeros((n_shards, 3))
    slots = defaultdict(list)
    for row in assignments:
        totals[row.shard] += row["size"], row.n_tokens, 1
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return totals / totals.mean(axis=0)


def shards_by_text(assignments):
    shards = defaultdict(set)
    for row in assignments:
        shards[row.text or ""].add(row.shard)
    return shards


def test_pack_picks_highest_dot_product_among_shards_with_byte_capacity():
    capacity = np.array([[0.5, 0.9, 0.1], [0.6, 0.1, 0.9], [0.05, 9, 9]])
    assert pack(
        np.array([[0.1, 0.3, 0.0], [0.1, 0.0, 0.2], [0.01, 0.01, 0.01]]), capacity
    ).tolist() == [0, 1, 2]


def test_balances_bytes_tokens_and_rows_across_lanes_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(0)
    words = rng.choices(["x ", "x" * 40 + " "], k=5000)
    texts = [
        f"{n} " + word * int(rng.paretovariate(2) * 9) for n, word in enumerate(words)
    ]
    docs = documents(spark, enumerate(texts + texts[:300] * 2 + texts[:1] * 50))
    assignments = assign_shards(
        docs, 7, keep=["doc_id", "text"], lane_size=1000
    ).collect()
    assert (
        len(assignments) == 5650
        and np.abs(relative_shard_loads(assignments, 7) - 1).max() < 0.02
    )
    assert {len(shards) for shards in shards_by_text(assignments).values()} == {1}
    assert_rows(
        assign_shards(docs.repartition(3), 7, keep=["doc_id", "text"], lane_size=1000),
        assignments,
    )


def test_splits_only_groups_that_exceed_shard_capacity(spark, as_if_large):
    hot_text = generate_text(0, 60)
    docs = documents(
        spark,
        [
            (n, [hot_text, generate_text(n, 20 + n % 80), "tiny"][n % 3])
            for n in range(3000)
        ],
    )
    assignments = assign_shards(
        docs, 10, keep=["text"], n_tokens=F.length("text") / 4
    ).collect()
    assert np.abs(relative_shard_loads(assignments, 10)[:, 0] - 1).max() < 0.02
    assert [
        text for text, shards in shards_by_text(assignments).items() if len(shards) > 1
    ] == [hot_text]


def test_assigns_slots_to_edge_case_rows_with_more_shards_than_rows(spark):
    assignments = assign_shards(
        documents(spark, edge_case_rows()), 40, keep=["doc_id", "text", "size", "group"]
    )
    assert assignments.columns == [
        "doc_id",
        "text",
        "size",
        "group",
        "n_tokens",
        "shard",
        "slot",
    ]
    rows = assignments.collect()
    relative_shard_loads(rows, 40)
    expected = [
        (doc_id, text, len((text or "").encode()) + 16, "extra")
        for doc_id, text in edge_case_rows()
    ]
    assert_rows([row[:4] for row in rows], expected)
    assert {len(shards) for shards in shards_by_text(rows).values()} == {1}
