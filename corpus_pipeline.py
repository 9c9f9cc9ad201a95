"""Tokenize raw documents for training: language ID, near-deduplication, decontamination, secret redaction, encoding.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is a corpus folder. All but the last preserve the columns of
``docs``. The first stage drops null and empty texts, but every stage accepts them, as well as null ids, duplicate
rows, extra columns of any name and empty tables; see each operator's docstring for how these are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.corpus import CorpusFolder
from playmart.llm.decontamination import drop_contaminated
from playmart.llm.language_id import fit_language_model, filter_by_language_score
from playmart.llm.secret_scan import redact_secrets
from playmart.llm.segments import vocabulary_file
from playmart.llm.sentence_pieces import (
    DEFAULT_MODEL,
    SentencePieceModel,
    with_round_trip,
)
from playmart.llm.simhash import drop_near_duplicates
from playmart.session import build_session
from playmart.storage import IterationCheckpointer


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the documents' language labels, and drop texts that have no letters or match no language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the corpus folder's benchmark."""
    return drop_contaminated(docs, CorpusFolder(spark, sf_dir).benchmark())


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` for redacted texts. No rows are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its token ids, and flag whether the round trip is lossless."""
    decoded_df = with_round_trip(
        docs, SentencePieceModel.load(vocabulary_file(DEFAULT_MODEL))
    )
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded_df.withColumn("lossless", is_lossless).drop("text", "decoded")


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a folder's documents, checkpointing each stage's output as Parquet in shared storage."""
    docs = CorpusFolder(spark, sf_dir).documents()
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
