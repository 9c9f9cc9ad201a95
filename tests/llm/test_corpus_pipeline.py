import numpy as np
import sentencepiece

import corpus_pipeline
from playmart.llm.segments import vocabulary_file
from playmart.llm.sentence_pieces import DEFAULT_MODEL
from playmart.storage import materialize
from tests.llm.corpora import documents, generate_text, write_corpus

FRENCH_SYLLABLES = "eau que ier ment oi ç é"


def test_each_stage_affects_only_its_target_rows(spark, tmp_path, as_if_large):
    clean_rows = [
        (
            (n, generate_text(n, 1500), "en", "a")
            if n % 2
            else (n, generate_text(n, 80, FRENCH_SYLLABLES), "fr", None)
        )
        for n in range(30)
    ]
    benchmark_text = generate_text(99, 25)
    dirty_rows = [
        (100, None, "en"),
        (101, "12 34 !!", "fr"),
        (102, clean_rows[1][1], "en"),
        (103, clean_rows[3][1] + " extra", None),
        clean_rows[5],
        (
            104,
            f"{generate_text(104, 70)} {benchmark_text} {generate_text(105, 20)}",
            "en",
        ),
        # Fake password, used only for testing.
        (105, f"{generate_text(106, 70)} password=z8Qw3Lp0Xv7b end", "en"),
    ]
    corpus_dir = write_corpus(tmp_path, benchmark=[(1, benchmark_text)])
    docs_df = source_df = documents(spark, clean_rows + dirty_rows)
    remaining_dirty_ids = [[5, 102, 103, 104, 105], [104, 105], [105], [105]]
    for (name, stage), expected_dirty_ids in zip(
        corpus_pipeline.STAGES, remaining_dirty_ids
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == source_df.dtypes, name
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(
            [*range(30), *expected_dirty_ids]
        ), name

    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(vocabulary_file(DEFAULT_MODEL))
    )
    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    decoded_texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.token_ids, "<u4").tolist())
        for row in encoded_rows
    }
    assert decoded_texts == {row[0]: row[1] for row in clean_rows} | {
        105: f"{generate_text(106, 70)} <SECRET> end"
    }
    assert all(
        row.lossless and row.score == row["a.b"] == "extra" for row in encoded_rows
    )


def test_pipeline_handles_edge_case_and_empty_corpora(spark, odd_corpus, empty_corpus):
    output_ids = [
        row.doc_id for row in corpus_pipeline.run(spark, odd_corpus).collect()
    ]
    assert sorted(doc_id for doc_id in output_ids if doc_id in range(12)) == [
        0,
        1,
        2,
        5,
        6,
        7,
    ]
    assert (output_ids.count(None), output_ids.count(8999), output_ids.count(9000)) == (
        1,
        2,
        0,
    )
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
