import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.backtracking import BacktrackingEncoder
from playmart.llm.queries import piece_round_trip
from playmart.llm.ragged import Ragged
from playmart.llm.segments import vocabulary_file
from playmart.llm.sentence_pieces import (
    DEFAULT_MODEL,
    SentencePieceModel,
    with_decoded_text,
    with_token_ids,
)
from tests.compare import assert_rows
from tests.llm.corpora import documents, edge_case_rows, generate_text, read_corpus_rows


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.load(vocabulary_file(DEFAULT_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(vocabulary_file(DEFAULT_MODEL))
    )


def encode_with_bos_eos(processor, text):
    return processor.encode(text or "", add_bos=True, add_eos=True)


@settings(max_examples=500)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(-4, 0), min_size=1
    ),
    st.text("aabbc"),
)
def test_backtracking_matches_bpe_merge_with_ties_and_unreachable_pieces(scores, text):
    encoder = BacktrackingEncoder(scores)
    assert encoder.encode(text) == encoder.merge(text)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text() | st.text("the  \n=-é日本"), max_size=4))
def test_encode_matches_sentencepiece_on_arbitrary_text(model, library, texts):
    ids = model.encode(
        Ragged.of_bytes(
            pa.array([text.replace("▁", " ") for text in texts], pa.string())
        )
    )
    assert ids.values.tolist() == [
        token for text in texts for token in encode_with_bos_eos(library, text)
    ]


def test_encode_matches_sentencepiece_on_concatenated_pieces_and_long_runs(
    model, library
):
    rng, pieces = random.Random(0), list(model.ids)
    texts = ["".join(rng.choices(pieces, k=6)) for _ in range(5000)] + [
        generate_text(0, 20_000).replace(" ", "")
    ]
    texts += [
        char * n + suffix
        for char in " =a"
        for n in [*range(70), 5001]
        for suffix in ("", "the", "🙂")
    ]
    ids = model.encode(Ragged.of_bytes(pa.array(texts)))
    assert ids.values.tolist() == [
        token for text in texts for token in encode_with_bos_eos(library, text)
    ]


def test_decode_matches_sentencepiece_and_rejects_out_of_range_ids(model, library):
    rng = random.Random(0)
    edge_case_ids = [
        0,
        1,
        2,
        *map(model.ids.get, [" ", "  ", " the"]),
        *(model.byte_ids[n] for n in "é 日".encode()),
    ]
    rows = [
        rng.choices(edge_case_ids if n % 2 else range(1000), k=n % 7)
        for n in range(4000)
    ]
    tokens = Ragged.of_lengths(
        np.array(sum(rows, []), np.int32), np.array(list(map(len, rows)))
    )
    assert [text.decode() for text in model.decode(tokens).to_pylist()] == [
        library.decode(row) or "" for row in rows
    ]
    with pytest.raises(ValueError):
        model.decode(Ragged.of_lengths(np.array([32_000]), np.array([1])))


def test_load_rejects_model_with_normalization(tmp_path):
    # Appending these bytes to the model enables the removal of extra whitespace.
    (tmp_path / "tidy.model").write_bytes(
        vocabulary_file(DEFAULT_MODEL).read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="no normalization"):
        SentencePieceModel.load(tmp_path / "tidy.model")


def test_round_trip_matches_sentencepiece_on_edge_cases(spark, model, library):
    rows = [*edge_case_rows(), (1, "▁marked▁ <s> <0x41>")]
    decoded = with_decoded_text(
        with_token_ids(documents(spark, rows), model), model
    ).collect()
    actual = [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist(), row.decoded)
        for row in decoded
    ]
    assert_rows(
        actual,
        [
            (
                n,
                encode_with_bos_eos(library, text),
                library.decode(encode_with_bos_eos(library, text)),
            )
            for n, text in rows
        ],
    )


def test_sample_digests_match_sentencepiece(spark, library, sample_dir):
    encoded = [
        (n, encode_with_bos_eos(library, text))
        for n, text in read_corpus_rows(sample_dir, "documents", "doc_id", "text")
    ]
    packed = [
        (n, len(ids), np.array(ids, "<u4"), library.decode(ids).encode())
        for n, ids in encoded
    ]
    expected = [
        (n, size, *(hashlib.sha256(data).hexdigest() for data in buffers))
        for n, size, *buffers in packed
    ]
    assert_rows(piece_round_trip(spark, sample_dir), expected)
