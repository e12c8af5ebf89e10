"""Running counts over a stream of reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.numbers import is_above
from platewise.functions.text import extract_words, words
from platewise.operators.features import inverse_document_frequency
from platewise.operators.filters import positive_user_reviews, open_restaurant_ids
from platewise.operators.joins import semi_join, min_name_per_id
from platewise.operators.ranking import top_k
from platewise.session import fits_broadcast
from platewise.sources.stored import AppendTable, KeyedTable, add_up
from platewise.streaming.job import (
    StreamJob,
    deduplicate_review_stream,
    deduplicate_stream,
)

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


class WordCounts(StreamJob):
    """Track each case-sensitive word's count and first-seen time, without deduplicating reviews."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = KeyedTable(
            spark,
            f"{folder}/counts",
            "word string, n bigint, first_seen timestamp_ntz",
            ["word"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        occurrences = stream.select(
            F.explode(extract_words("text")).alias("word"), "received_at"
        )
        return occurrences.groupBy("word").agg(
            F.count("*").alias("n"), F.min("received_at").alias("first_seen")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


class UserWordCounts(StreamJob):
    """Count each word's occurrences (``tf``) and containing reviews (``n_reviews``) in a user's positive reviews.

    Batches store increments, so the stream's state holds review ids and not the far larger counts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "user_id string, word string, tf bigint, n_reviews bigint"
        self._counts = KeyedTable(
            spark, f"{folder}/counts", schema, ["user_id", "word"], add_up
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_review_stream(
            positive_user_reviews(stream), "user_id", "text"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Exploding a review's full and distinct word lists gives both counts in one aggregation.
        word_lists = batch.select("user_id", words("text").alias("words")).selectExpr(
            "user_id",
            "posexplode(array(words, array_distinct(words))) AS (once, words)",
        )
        grouped = word_lists.selectExpr(
            "user_id", "once", "explode(words) AS word"
        ).groupBy("user_id", "word")
        self._counts.write(
            grouped.agg(
                F.expr("sum(1 - once) AS tf"), F.expr("sum(once) AS n_reviews")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class DocumentFrequencies(StreamJob):
    """Track each word's document frequency and IDF, treating each open restaurant's reviews as one document."""

    # An empty sentinel word is added to every review, so its document frequency is the number of restaurants.
    _ANY_REVIEW = ""

    def __init__(self, spark: SparkSession, folder: str, businesses: DataFrame):
        super().__init__(spark, folder)
        self._restaurants = open_restaurant_ids(businesses)
        self._frequencies = KeyedTable(
            spark, f"{folder}/frequencies", "word string, df bigint", ["word"], add_up
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Filter to open restaurants early if a broadcast join avoids a shuffle. Otherwise ``store`` does it.
        if fits_broadcast(self._restaurants):
            stream = stream.join(
                F.broadcast(self._restaurants), "business_id", "left_semi"
            )
        terms = F.array_append(F.array_distinct(words("text")), self._ANY_REVIEW)
        return deduplicate_stream(
            stream.select("business_id", F.explode(terms).alias("word")),
            "business_id",
            "word",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        first_occurrences = semi_join(batch, self._restaurants, "business_id")
        self._frequencies.write(
            first_occurrences.groupBy("word").agg(F.count("*").alias("df")), batch_id
        )

    def result(self) -> DataFrame:
        frequencies = self._frequencies.read()
        is_total = F.col("word") == self._ANY_REVIEW
        n_restaurants = frequencies.filter(is_total).agg(F.sum("df")).scalar()
        return frequencies.filter(~is_total).withColumn(
            "idf", inverse_document_frequency(n_restaurants)
        )


class MonthlyReviewCounts(StreamJob):
    """Count reviews per business and month posted. There is no watermark, so late reviews always update their month."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "business_id string, month_start date, n_reviews bigint, n_positive bigint, n_late bigint"
        self._months = KeyedTable(
            spark, f"{folder}/months", schema, ["business_id", "month_start"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_reviews = stream.dropna(subset=["business_id", "posted_at"])
        return (
            deduplicate_review_stream(
                valid_reviews, "business_id", "stars", "posted_at", "received_at"
            )
            .groupBy(
                "business_id",
                F.trunc(F.to_date("posted_at"), "month").alias("month_start"),
            )
            .agg(
                F.count("*").alias("n_reviews"),
                F.count_if(is_above("stars")).alias("n_positive"),
                F.expr(
                    f"count_if(received_at > posted_at + {LATENESS_THRESHOLD}) AS n_late"
                ),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._months.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self._months.read()


class MostActiveUsers(StreamJob):
    """Publish the top ``k`` users by review count after every batch.

    Counts only increase, so the only candidates are the previous top ``k`` and the users in the current batch.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame, k: int = 10):
        super().__init__(spark, folder)
        self._users, self._k = users, k
        self._leaders = AppendTable(
            spark,
            f"{folder}/leaders",
            "place bigint, user_id string, name string, n_reviews bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        user_reviews = deduplicate_review_stream(
            stream.filter(F.isnotnull("user_id")), "user_id"
        )
        return user_reviews.groupBy("user_id").agg(F.count("*").alias("n_reviews"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        candidates = batch.unionByName(
            self._leaders.read_last(before=batch_id).select(batch.columns)
        )
        counts = candidates.groupBy("user_id").agg(
            F.max("n_reviews").alias("n_reviews")
        )
        top_users = top_k(counts, [F.desc("n_reviews"), "user_id"], self._k)
        names = min_name_per_id(semi_join(self._users, top_users, "user_id"), "user_id")
        self._leaders.write(top_users.join(names, "user_id", "left"), batch_id)

    def result(self) -> DataFrame:
        return self._leaders.read_last()
