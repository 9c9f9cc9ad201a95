"""Queries that run each corpus operator on a full corpus folder, returning digests in place of large outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import secret_scan
from playmart.llm.byte_pairs import DEFAULT_RANKS, BytePairTokenizer
from playmart.llm.corpus import CorpusFolder, in_fold
from playmart.llm.decontamination import with_benchmark_overlap
from playmart.llm.language_id import fit_language_model, with_language
from playmart.llm.quality_rules import apply_cutoffs, calibrate_cutoffs
from playmart.llm.segments import vocabulary_file
from playmart.llm.sentence_pieces import (
    DEFAULT_MODEL,
    SentencePieceModel,
    with_round_trip,
)
from playmart.llm.sharding import assign_shards
from playmart.llm.simhash import cluster_near_duplicates
from playmart.llm.text_measures import METRIC_COLUMNS, with_text_metrics
from playmart.llm.toxicity import fit_toxicity_model, with_toxicity
from playmart.llm.training_order import read_training_shards, write_training_shards
from playmart.llm.warc import WebArchive
from playmart.storage import materialize, scratch_folder

TOXICITY_THRESHOLD = 0.7
N_SHARDS = 40


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards, and read every slot back."""
    folder = scratch_folder(spark, "shards").path
    tokenizer = BytePairTokenizer.load(vocabulary_file(DEFAULT_RANKS))
    write_training_shards(
        CorpusFolder(spark, data_dir).documents(), folder, tokenizer, key="epoch-0"
    )
    return read_training_shards(spark, folder)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive, read them back through the index, and return each page's metadata."""
    archive = WebArchive(spark, scratch_folder(spark, "archive").path)
    archive.write(CorpusFolder(spark, data_dir).pages())
    return archive.read().select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score. A third of the documents are held out from training."""
    corpus = CorpusFolder(spark, data_dir)
    held_out = in_fold(1, 3)
    model = fit_toxicity_model(corpus.documents(), corpus.labels().filter(~held_out))
    return with_toxicity(corpus.documents(), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and its language's calibrated cutoffs."""
    corpus = CorpusFolder(spark, data_dir)
    metrics = materialize(
        with_text_metrics(corpus.documents()).select("doc_id", "lang", *METRIC_COLUMNS)
    )
    flagged = apply_cutoffs(metrics, calibrate_cutoffs(metrics, corpus.labels()))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return flagged.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("reasons"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are assigned by size, not by key, so ``grown_shard`` is null."""
    docs = CorpusFolder(spark, data_dir).documents()
    checksummed = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return assign_shards(checksummed, N_SHARDS, keep=["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(CorpusFolder(spark, data_dir).documents())
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, treating its source as the owner and the document as the repository."""

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    pattern_kinds = (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)
    return secret_scan.with_secrets(CorpusFolder(spark, data_dir).documents()).select(
        "doc_id",
        *(
            F.size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_secrets("kind", *pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_secrets("kind", secret_scan.OWNED)).cast("long").alias("n_owned"),
        F.size(filter_secrets("verdict", secret_scan.EXAMPLE))
        .cast("long")
        .alias("n_examples"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language. A quarter of the documents are held out from training."""
    docs = (
        CorpusFolder(spark, data_dir).documents().withColumn("held_out", in_fold(2, 4))
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return benchmark overlap statistics for each document."""
    corpus = CorpusFolder(spark, data_dir)
    return with_benchmark_overlap(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        "longest_match_start",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and decoded text."""
    model = SentencePieceModel.load(vocabulary_file(DEFAULT_MODEL))
    return with_round_trip(CorpusFolder(spark, data_dir).documents(), model).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
