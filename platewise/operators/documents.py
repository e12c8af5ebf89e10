"""Documents that span multiple rows of text, such as all the reviews of one restaurant."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise import settings
from platewise.functions.text import split_into_chunks
from platewise.operators.filters import (
    positive_user_reviews,
    open_restaurant_ids,
    project_keyed_text,
)
from platewise.operators.joins import store_unless_broadcastable
from platewise.operators.skew import KeyStats, census, hot_keys
from platewise.session import fits_broadcast
from platewise.sources.scratch import materialize


@dataclass(frozen=True)
class Documents:
    """Rows of ``id`` and ``text``, optionally filtered to the distinct ids in ``only``.

    The id filter is kept separate from the texts so that it can be applied after aggregation,
    or in the same shuffle, avoiding an extra skewed join.
    """

    texts: DataFrame
    only: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.texts.sparkSession

    def aggregate(self, *agg_exprs: Column) -> DataFrame:
        """Aggregate the texts by ``id``, returning one row per document."""
        grouped = self.texts.groupBy("id").agg(*agg_exprs)
        return (
            grouped if self.only is None else grouped.join(self.only, "id", "left_semi")
        )

    def sizes(self) -> DataFrame:
        """Count the texts in each document as ``n``, including nulls."""
        return self.aggregate(F.count("*").alias("n"))

    def ids(self) -> DataFrame:
        return self.sizes().select("id")

    def census(self) -> KeyStats:
        """Count the documents and detect hot keys among all ids whose texts would be shuffled."""
        if self.only is None or fits_broadcast(self.only):
            return census(self.sizes(), "id")
        return KeyStats(self.ids().count(), hot_keys(self.texts, "id"))

    def with_min_texts(self, min_texts: int) -> "Documents":
        """Filter to documents with at least ``min_texts`` texts."""
        return replace(
            self,
            only=materialize(self.sizes().filter(F.col("n") >= min_texts).select("id")),
        )


def profile_documents(profiles: DataFrame, key: str) -> Documents:
    """Build documents from precomputed profiles, chunking long ones to avoid tokenizing them all at once."""
    chunks = F.explode(
        split_into_chunks("text", settings.CHUNK_BYTES.of(profiles.sparkSession))
    )
    return Documents(
        project_keyed_text(profiles, key, "reviews").withColumn("text", chunks)
    )


def user_documents(reviews: DataFrame) -> Documents:
    """Build one document per user from their positive reviews."""
    return Documents(project_keyed_text(positive_user_reviews(reviews), "user_id"))


def restaurant_documents(reviews: DataFrame, businesses: DataFrame) -> Documents:
    """Build one document per open restaurant from its reviews, regardless of rating."""
    return Documents(
        project_keyed_text(reviews, "business_id"),
        store_unless_broadcastable(open_restaurant_ids(businesses).toDF("id")),
    )
