"""Sparse TF-IDF vectors, stored as one row per non-zero value: ``id``, ``term`` and ``weight``."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise import settings
from platewise.functions.hashing import feature_bucket
from platewise.functions.text import words
from platewise.operators.documents import Documents
from platewise.operators.joins import join_dimension
from platewise.operators.skew import repartition_if_small
from platewise.session import fits_broadcast, input_bytes, task_slots
from platewise.sources.scratch import materialize, materialize_with_metrics

MIN_DOC_FREQ = 2

_BYTES_PER_STORED_COUNT = 3

USER, BUSINESS = "user", "business"


@dataclass(frozen=True)
class TermCounts:
    """Rows of ``id``, ``term`` and ``tf``, with the document count and an optional predicate matching hot ids.

    Documents without terms have no rows but are included in the document count.
    """

    rows: DataFrame
    n_documents: int
    hot: Column | None = None

    def stored(self) -> "TermCounts":
        return replace(self, rows=materialize(self.rows))

    def mapped(self, mapping: DataFrame) -> "TermCounts":
        """Map each ``term`` to its ``replacement``, summing the counts of terms that map to the same value."""
        remapped = join_dimension(self.rows, mapping, "term", generous=True).selectExpr(
            "id", "replacement AS term", "tf"
        )
        # Keep each document in one partition for downstream steps, unless its id is a hot key.
        partition_cols = ["id"]
        if self.hot is not None:
            remapped = remapped.withColumn("part", F.when(self.hot, F.hash("term")))
            partition_cols = ["id", "part"]
        merged = (
            remapped.repartition(*partition_cols)
            .groupBy(*partition_cols, "term")
            .agg(F.sum("tf").alias("tf"))
        )
        return replace(self, rows=merged.drop("part").sortWithinPartitions("id"))


def _repartition_by_document(
    texts: DataFrame, selected_ids: DataFrame | None
) -> DataFrame:
    """Co-locate each selected document's texts in one shuffle, which a join to ``selected_ids`` can reuse.

    Term counts use 30 times the memory of the shuffled text, which Spark ignores when sizing partitions.
    The partition count is therefore derived from the input size whenever it would exceed the task slots.
    """
    spark = texts.sparkSession
    n_partitions = math.ceil(input_bytes(texts) / settings.COUNT_BYTES.of(spark))
    partitioning = (n_partitions, "id") if n_partitions > task_slots(spark) else ("id",)
    if selected_ids is not None and not fits_broadcast(selected_ids):
        return texts.repartition(*partitioning).join(
            selected_ids.hint("merge"), "id", "left_semi"
        )
    if selected_ids is not None:
        texts = texts.join(F.broadcast(selected_ids), "id", "left_semi")
    return texts.repartition(*partitioning).sortWithinPartitions("id")


def term_frequency(
    docs: Documents,
    split: Callable[[str], Column] = words,
    num_features: int | None = None,
) -> TermCounts:
    """Count each document's terms, or their hash buckets if ``num_features`` is given.

    Text is much smaller than its term counts, so it is shuffled by document before counting.
    Documents with hot ids are instead pre-aggregated map-side and their partial counts merged.
    """

    def count_terms(texts: DataFrame) -> DataFrame:
        terms = texts.select("id", F.explode(split("text")).alias("term"))
        if num_features is not None:
            terms = terms.withColumn("term", feature_bucket("term", num_features))
        return terms.groupBy("id", "term").agg(F.count("*").alias("tf"))

    n_documents, is_hot = docs.census()
    if is_hot is None:
        return TermCounts(
            count_terms(_repartition_by_document(docs.texts, docs.only)), n_documents
        )
    hot_texts = repartition_if_small(docs.texts.filter(is_hot))
    if docs.only is not None:
        hot_texts = hot_texts.join(
            F.broadcast(docs.only.filter(is_hot)), "id", "left_semi"
        )
    regular_texts = _repartition_by_document(docs.texts.filter(~is_hot), docs.only)
    return TermCounts(
        count_terms(regular_texts).unionByName(count_terms(hot_texts)),
        n_documents,
        is_hot,
    )


def inverse_document_frequency(
    n_documents: Column | int, min_doc_freq: int = MIN_DOC_FREQ
) -> Column:
    """Compute ``ln((N + 1) / (df + 1))`` from the ``df`` column, or 0 where ``df`` is below ``min_doc_freq``."""
    doc_freq = F.col("df")
    return F.when(
        doc_freq >= min_doc_freq, F.log((n_documents + 1) / (doc_freq + 1))
    ).otherwise(0.0)


def fit_idf(tf: TermCounts, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Compute the document frequency (``df``) and ``idf`` of each ``term``."""
    doc_freqs = tf.rows.groupBy("term").agg(F.count("*").alias("df"))
    return doc_freqs.withColumn(
        "idf", inverse_document_frequency(tf.n_documents, min_doc_freq)
    )


def tfidf(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """Add the TF-IDF ``weight`` to materialized term counts, dropping zero-weight rows.

    If ``idf`` has a ``df`` column, it identifies the hot terms to broadcast without scanning ``counts``.
    Frequent zero-weight terms are then also dropped without being shuffled.
    """
    count_col = "df" if "df" in idf.columns else ""
    estimated_rows = input_bytes(counts) // _BYTES_PER_STORED_COUNT
    filtered_idf = idf.filter(
        f"idf > 0 OR df > {settings.HOT_KEY_ROWS.of(idf.sparkSession)}"
        if count_col
        else "idf > 0"
    )
    with_idf = join_dimension(
        counts,
        filtered_idf,
        "term",
        rows=count_col,
        generous=True,
        n_facts=estimated_rows,
    ).filter("idf > 0")
    return with_idf.select(
        *counts.columns, (F.col("tf") * F.col("idf")).alias("weight")
    )


def weigh(tf: TermCounts, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Fit IDF on the given documents and return their TF-IDF vectors."""
    tf = tf.stored()
    return tfidf(tf.rows, materialize(fit_idf(tf, min_doc_freq)))


def l2_norm() -> Column:
    """Return an aggregate expression for the L2 norm of a vector's ``weight`` rows."""
    return F.expr("sqrt(sum(weight * weight))")


def normalize_vectors(vectors: DataFrame, output_col: str = "weight") -> DataFrame:
    """Scale each vector to unit L2 norm."""
    norms, metrics = materialize_with_metrics(
        vectors.groupBy("id").agg(l2_norm().alias("_length"), F.count("*").alias("_n")),
        entries=F.sum("_n"),
    )
    with_norms = join_dimension(
        vectors, norms, "id", costly=True, rows="_n", n_facts=metrics["entries"]
    )
    return with_norms.withColumn(output_col, F.expr("weight / _length")).drop(
        "_length", "_n"
    )


def stack_vectors(users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Union the user and business rows, with a leading ``side`` column identifying the source."""
    user_rows = users.selectExpr(f"'{USER}' AS side", "*")
    return user_rows.unionByName(businesses.selectExpr(f"'{BUSINESS}' AS side", "*"))


def hash_collisions(vocabulary: DataFrame, bits: Sequence[int]) -> DataFrame:
    """Compute hash collision statistics for rows of ``word`` and ``n``, at each feature space size ``2 ** bits``."""
    bit_widths = F.explode(F.lit(list(bits)).cast("array<bigint>")).alias("bits")
    buckets = (
        vocabulary.select("word", "n", bit_widths)
        .groupBy(
            "bits", feature_bucket("word", F.expr("shiftleft(1L, cast(bits AS int))"))
        )
        .agg(F.count("*").alias("words"), F.sum("n").alias("n"))
        .select("bits", "words", "n")
    )
    empty_buckets = vocabulary.sparkSession.range(1).select(
        bit_widths, F.lit(0).alias("words"), F.lit(0).alias("n")
    )
    return (
        buckets.unionByName(empty_buckets)
        .groupBy("bits")
        .agg(
            F.expr("count_if(words > 0) AS n_buckets"),
            F.expr("sum(if(words > 1, words, 0)) AS n_colliding"),
            F.expr("sum(if(words > 1, n, 0)) AS n_occurrences"),
            F.max("words").alias("max_words"),
        )
    )
