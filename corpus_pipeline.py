"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is materialized before the next one starts, so
executor loss only reruns tasks of the current stage. Every stage except the last returns documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.language_id import fit_languages, identify_language, is_recognized
from platewise.llm.near_duplicates import drop_near_duplicates
from platewise.llm.packing import tokenize_into_pieces, pack_pieces
from platewise.llm.queries import TOKENIZER_FILE
from platewise.llm.rows import store
from platewise.llm.secret_scan import redact_secrets
from platewise.llm.substring_dedup import remove_repeated_passages
from platewise.llm.tables import DOCUMENT_COLUMNS, read_documents, get_tokenizer_path


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labeled languages."""
    return (
        identify_language(docs, fit_languages(docs))
        .filter(is_recognized())
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster of near-duplicates (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document. Drop documents that lose every word."""
    return _recompute_n_chars(
        remove_repeated_passages(docs).filter("n_removed = 0 OR n_removed < n_words")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping the documents that contain them."""
    return _recompute_n_chars(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum and its position in a sequence."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(TOKENIZER_FILE), special_as_text=True
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
