"""Train embeddings from interaction counts with implicit-feedback ALS (Hu, Koren, Volinsky 2008)."""

import math

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.keys import CompactKeys, dictionary
from playmart.operators.skew import HotKeys, Sample, skew_join
from playmart.session import run_concurrently, shuffle_partitions, partition_count_for
from playmart.storage import materialize

# Each iteration shuffles a factor to every block on the other side that references it, so use a few large blocks.
_PAIRS_PER_BLOCK = 12_000_000
_MIN_ROW_BLOCKS = 8
_MIN_COLUMN_BLOCKS = 4


def train_embeddings(
    interactions: DataFrame,
    entity_col: str,
    context_col: str,
    dimensions: int,
    iterations: int = 6,
    shortened: CompactKeys | None = None,
) -> DataFrame:
    """Return a unit ``vector`` per entity, such that entities with similar contexts have similar vectors.

    ``interactions`` must be materialized and non-empty, with one row and a ``strength`` per pair. Both factor
    matrices stay distributed, unlike Word2Vec's or LDA's, which must fit on one machine. A salted entity gets the
    normalized sum of its factors. If entities are encoded as compact keys, ``shortened`` restores their original values.
    """
    spark = interactions.sparkSession
    salted = split_skewed_interactions(interactions, entity_col, context_col)
    row_lookup, column_lookup = run_concurrently(
        spark,
        lambda: _build_row_lookup(salted, entity_col, shortened),
        lambda: dictionary(salted, "column", "column_id"),
    )
    encoded = skew_join(
        skew_join(salted, row_lookup.select("row", "id"), "row"),
        column_lookup,
        "column",
        like=salted,
    )
    # Materialize because ALS.fit evaluates its input twice.
    matrix = materialize(
        encoded.select("id", "column_id", F.col("strength").cast("float"))
    )
    n_pairs = matrix.count()
    n_blocks = math.ceil(n_pairs / _PAIRS_PER_BLOCK)
    als = ALS(
        userCol="id",
        itemCol="column_id",
        ratingCol="strength",
        implicitPrefs=True,
        alpha=4.0,
        rank=dimensions,
        maxIter=iterations,
        numUserBlocks=max(n_blocks, min(_MIN_ROW_BLOCKS, shuffle_partitions(spark))),
        numItemBlocks=max(n_blocks, _MIN_COLUMN_BLOCKS),
        seed=0,
    )
    factors = (
        als.fit(matrix)
        .userFactors.join(row_lookup, "id")
        .select(F.col("name").alias(entity_col), "features")
    )
    factor_sum = array_to_vector(
        F.array(*[F.sum(F.col("features")[dim]) for dim in range(dimensions)])
    )
    # Deterministic partitioning and ordering keep downstream random sampling independent of the input's partitioning.
    raw_vectors = (
        factors.repartition(partition_count_for(spark, n_pairs), entity_col)
        .groupBy(entity_col)
        .agg(factor_sum.alias("factor"))
    )
    return (
        Normalizer(inputCol="factor", outputCol="vector")
        .transform(raw_vectors.sortWithinPartitions(entity_col))
        .drop("factor")
    )


def _build_row_lookup(
    salted: DataFrame, entity_col: str, shortened: CompactKeys | None
) -> DataFrame:
    """Map each matrix ``row`` to its entity's original ``name`` and an ``id`` unaffected by key compaction."""
    row = F.col("row")
    if shortened is None:
        return dictionary(salted, "row", "id").withColumn("name", row[entity_col])
    restored_rows = shortened.restore(salted.select("row.*").distinct()).select(
        F.struct("*").alias("row")
    )
    row_lookup = dictionary(restored_rows, "row", "id").withColumn(
        "name", row[entity_col]
    )
    return row_lookup.withColumn(
        "row",
        F.struct(shortened.key("name").alias(entity_col), row["piece"].alias("piece")),
    )


def split_skewed_interactions(
    interactions: DataFrame, entity_col: str, context_col: str
) -> DataFrame:
    """Return (row, column, strength) matrix entries, salting hot keys so that no row or column overloads a task.

    ALS solves each row and each column in a single task. A very popular artist is therefore split into several
    columns, each with a subset of the listeners, and an entity that occurs in most contexts into several rows.
    """
    full_sample = Sample(interactions, 1)

    def salt_key(key_col: str, other_col: str) -> Column:
        return F.struct(
            key_col,
            HotKeys.of(full_sample, [key_col]).piece(key_col, other_col).alias("piece"),
        )

    row, column = run_concurrently(
        interactions.sparkSession,
        lambda: salt_key(entity_col, context_col),
        lambda: salt_key(context_col, entity_col),
    )
    return interactions.select(row.alias("row"), column.alias("column"), "strength")
