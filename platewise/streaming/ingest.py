"""Streaming review ingestion: upserting delivered files and cleaning new text."""

from pyspark.sql import DataFrame, SparkSession

from platewise.jobs.merges import open_review_table
from platewise.operators.cleaning import clean_text
from platewise.operators.filters import filter_positive
from platewise.operators.spelling import fit_spelling, with_forms
from platewise.sources.deliveries import review_records
from platewise.sources.scratch import materialize
from platewise.sources.stages import write_once
from platewise.sources.stored import AppendTable
from platewise.streaming.job import StreamJob, deduplicate_review_stream


class ReviewFileUpserts(StreamJob):
    """Upsert the latest version of each review from a stream of delivered files, quarantining invalid records."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.reviews = open_review_table(spark, folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return review_records(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.reviews.apply(batch, batch_id)

    def result(self) -> DataFrame:
        return self.reviews.table.read().select(
            "review_id", "file_id", *self.reviews.fields
        )


class CleanedReviews(StreamJob):
    """Spell-correct and stem each positive review. The spelling model is fitted once and reused across restarts."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        training: DataFrame,
        dictionary: DataFrame,
    ):
        super().__init__(spark, folder)

        def fit_and_save(path: str) -> None:
            with_forms(materialize(fit_spelling(training, dictionary))).write.parquet(
                path
            )

        self._model = spark.read.parquet(
            write_once(spark, f"{folder}/spelling", fit_and_save)
        )
        self._cleaned = AppendTable(
            spark,
            f"{folder}/cleaned",
            "review_id bigint, user_id string, cleaned string",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_review_stream(filter_positive(stream), "user_id", "text")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._cleaned.write(
            clean_text(
                batch.withColumnRenamed("text", "cleaned"), self._model, "cleaned"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._cleaned.read()
