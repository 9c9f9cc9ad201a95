from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from playmart.llm.byte_pairs import DEFAULT_RANKS, SPLIT_PATTERN, BytePairTokenizer
from playmart.llm.feistel import FeistelPermutation
from playmart.llm.ragged import Ragged
from playmart.llm.segments import vocabulary_file
from playmart.llm.training_order import (
    ShardLayout,
    read_training_shards,
    stream_sequences,
    write_training_shards,
)
from tests.llm.corpora import documents, edge_case_rows, generate_text

ROWS = [*edge_case_rows(), *[(n, generate_text(n, 5 * n)) for n in range(40)]]
SHARD_OPTIONS = {"sequence_length": 64, "sequences_per_shard": 100}


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer.load(vocabulary_file(DEFAULT_RANKS))


@pytest.fixture(scope="module")
def encode(tokenizer):
    reference = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: (*reference.encode_ordinary(text or ""), tokenizer.end_id)


@pytest.fixture(scope="module")
def folder(spark, tokenizer, tmp_path_factory):
    shard_dir = str(tmp_path_factory.mktemp("training") / "first run")
    write_training_shards(
        documents(spark, ROWS), shard_dir, tokenizer, "k", **SHARD_OPTIONS
    )
    return shard_dir


def shard_bytes(shard_dir):
    return [file.read_bytes() for file in sorted(Path(shard_dir).glob("*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_inverse_round_trips(size):
    permutation = FeistelPermutation(size, "k")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert sorted(slots) == list(indices) == list(permutation.inverse(slots))


def test_permutation_is_uncorrelated_depends_on_key_and_supports_large_ranges():
    indices = np.arange(5000)
    slots_a, slots_b = (FeistelPermutation(5000, key).forward(indices) for key in "ab")
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.06
    )
    large_permutation = FeistelPermutation(3 * 10**15, "a")
    assert (
        large_permutation.inverse(large_permutation.forward(indices)).tolist()
        == indices.tolist()
    )
    with pytest.raises(ValueError):
        FeistelPermutation(5, "a").forward(np.array([5]))


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text("as't1é  \n\t\xa0 .日", max_size=20), max_size=5))
def test_splitting_on_spaces_preserves_tokenization(tokenizer, encode, texts):
    ids = tokenizer.encode(Ragged.of_bytes(pa.array(texts, pa.string())))
    assert ids.values.tolist() == [token for text in texts for token in encode(text)]


def test_unshuffled_sequences_reconstruct_documents(spark, folder, tokenizer, encode):
    layout = ShardLayout.of(folder)
    entries = sorted(
        read_training_shards(spark, folder).collect(), key=lambda entry: entry.sequence
    )
    assert [entry.slot for entry in entries] == layout.permutation().forward(
        np.arange(layout.n_sequences)
    ).tolist()
    actual, tokens = Counter(), []
    for entry in entries:
        doc_ids = iter(entry.doc_ids)
        for token in np.frombuffer(entry.tokens, layout.dtype)[
            : entry.n_tokens
        ].tolist():
            tokens.append(token)
            if token == tokenizer.end_id:
                actual[next(doc_ids), tuple(tokens)] += 1
                tokens = []
    assert actual == Counter((doc_id, encode(text)) for doc_id, text in ROWS)
    assert {entry.n_tokens for entry in entries[:-1]} == {64}


def test_shards_have_fixed_stride_and_reads_resume_from_any_slot(spark, folder):
    shards = shard_bytes(folder)
    n_sequences = ShardLayout.of(folder).n_sequences
    assert len(shards) > 8 and {len(shard) for shard in shards[:-1]} == {100 * 128}
    for slot in (0, 99, 100, 437, n_sequences - 1, n_sequences, n_sequences + 1):
        assert (
            b"".join(map(bytes, stream_sequences(folder, slot)))
            == b"".join(shards)[slot * 128 :]
        )
    resumed = sorted(
        read_training_shards(spark, folder, first_slot=437)
        .select("slot", "tokens")
        .collect()
    )
    assert b"".join(tokens for _, tokens in resumed) == b"".join(shards)[437 * 128 :]


def test_shard_bytes_are_independent_of_row_order_and_partitioning(
    spark, folder, tokenizer, tmp_path
):
    write_training_shards(
        documents(spark, ROWS[::-1]).repartition(3),
        str(tmp_path),
        tokenizer,
        "k",
        **SHARD_OPTIONS
    )
    assert shard_bytes(tmp_path) == shard_bytes(folder)
    # Simulate a corrupt shard.
    (tmp_path / "shard-0000001.bin").write_bytes(bytes(100 * 128))
    with pytest.raises(PythonException, match="damaged"):
        read_training_shards(spark, str(tmp_path)).collect()


def test_write_rejects_non_empty_directory(spark, folder, tokenizer):
    with pytest.raises(FileExistsError):
        write_training_shards(documents(spark, ROWS), folder, tokenizer, "other")
