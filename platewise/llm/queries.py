"""Predefined queries that run each operator over a full corpus and return per-row results.

Texts and token ids are returned as digests so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import (
    bpe,
    importance,
    language_id,
    multi_index,
    packing,
    secret_scan,
    token_counts,
)
from platewise.llm.minhash import NearDuplicateRule
from platewise.llm.near_duplicates import near_duplicate_groups
from platewise.llm.rows import text_or_empty
from platewise.llm.substring_dedup import remove_repeated_passages
from platewise.llm.tables import read_corpus_table, read_documents, get_tokenizer_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_documents(spark, sf_dir).select("doc_id", "text")


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and a digest of known-format spans."""
    secrets = F.col("secrets")

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(secrets, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return secret_scan.scan_secrets(_read_texts(spark, sf_dir), with_names=True).select(
        "doc_id",
        *map(count_kind, ("assign", "access", "hex")),
        F.sha2(
            _format_spans(F.filter(secrets, lambda span: span["kind"] != "random")), 256
        ).alias("base_sha256"),
        _format_spans(secrets).alias("spans"),
        count_kind("random"),
    )


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training for evaluation."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, sf_dir).withColumn("held_out", held_out)
    predictions = language_id.identify_language(
        docs, language_id.fit_languages(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def select_by_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the corpus towards documents labelled high quality, using the positive label rate as the fraction."""
    docs = _read_texts(spark, sf_dir)
    labels = read_corpus_table(spark, sf_dir, "labels")
    fraction = labels.agg(F.expr("coalesce(avg(int(quality = 1)), 1D)")).first()[0]
    return importance.rank_by_importance(
        docs, importance.fit_log_ratios(docs, labels.filter("quality = 1")), fraction
    )


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each document piece."""
    pieces = packing.tokenize_into_pieces(
        _read_texts(spark, sf_dir), get_tokenizer_path(TOKENIZER_FILE)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and the decoded bytes."""
    ranks = bpe.read_ranks(get_tokenizer_path(RANKS_FILE))
    ids = F.col("ids")
    return bpe.encode(_read_texts(spark, sf_dir), ranks).select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(bpe.as_uint32(ids, ranks), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def remove_shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents and return word counts and a digest of the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    cleaned = remove_repeated_passages(_read_texts(spark, sf_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return multi_index.search(
        multi_index.build_index(vectors), vectors.filter("vec_id % 100 = 0")
    )


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.8 on 4-word shingles."""
    grouped = near_duplicate_groups(
        _read_texts(spark, sf_dir), NearDuplicateRule(words=4)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def count_paragraph_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-paragraph token counts, which sum to the document's total."""
    return token_counts.count_by_paragraph(
        _read_texts(spark, sf_dir), get_tokenizer_path(TOKENIZER_FILE)
    )
