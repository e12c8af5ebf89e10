"""Incrementally refresh stored recommendations from delivered files, reusing the initial IDF weights.

The ids affected by a delivery are logged before it is applied. Their profiles are then rebuilt
from the stored reviews. The rebuild is idempotent, so an interrupted run can be rerun.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.jobs.merges import open_business_table, open_review_table
from platewise.operators.documents import (
    Documents,
    restaurant_documents,
    user_documents,
)
from platewise.operators.features import BUSINESS, USER, fit_idf, term_frequency, tfidf
from platewise.operators.joins import semi_join, join_dimension
from platewise.operators.ranking import top_scores_per_group
from platewise.operators.recommend import best_restaurants
from platewise.session import run_concurrently, map_concurrently
from platewise.sources.deliveries import read_delivery_folder
from platewise.sources.scratch import materialize
from platewise.sources.stages import write_once
from platewise.sources.stored import AppendTable, KeyedTable, newest_where
from platewise.sources.tables import read_tables

_STATUS_EXPR = """CASE WHEN old_business_id IS NULL THEN 'added' WHEN business_id IS NULL THEN 'removed'
    WHEN business_id = old_business_id THEN 'kept' WHEN profiled THEN 'changed' ELSE 'withdrawn' END AS status"""


class _ProfileVectorStore:
    """Stored TF-IDF vectors for one side (users or businesses), with the IDF table fitted at initialization."""

    def __init__(self, folder: str, docs: Documents):
        schema = "id string, term string, weight double"
        self.vectors = KeyedTable(
            docs.spark,
            f"{folder}/vectors",
            schema,
            ["id", "term"],
            newest_where("weight > 0"),
        )
        counts = (
            term_frequency(docs).stored() if self.vectors.next_number() == 0 else None
        )
        idf_path = write_once(
            docs.spark,
            f"{folder}/idf",
            lambda path: fit_idf(counts).write.parquet(path),
        )
        self._idf = docs.spark.read.parquet(idf_path)
        if counts:
            self.vectors.write(tfidf(counts.rows, self._idf))

    def rebuild(self, docs: Documents, ids: DataFrame) -> DataFrame:
        """Recompute and replace the vectors for the materialized ``ids`` from ``docs``, and return the new vectors."""
        target_ids = (
            ids
            if docs.only is None
            else materialize(docs.only.join(ids, "id", "left_semi"))
        )
        new_vectors = materialize(
            tfidf(
                term_frequency(Documents(docs.texts, target_ids)).stored().rows,
                self._idf,
            )
        )
        tombstones = (
            self.vectors.read_keys(ids)
            .join(new_vectors, self.vectors.key, "left_anti")
            .withColumn("weight", F.lit(0.0))
        )
        self.vectors.write(tombstones.unionByName(new_vectors.drop("tf")))
        return new_vectors


class StoredRecommendations:
    """Each user's best open restaurant, stored in ``folder`` and initialized from the given tables if absent."""

    def __init__(self, folder: str, reviews: DataFrame, businesses: DataFrame):
        spark = self._spark = reviews.sparkSession
        self._reviews, self._businesses = run_concurrently(
            spark,
            lambda: open_review_table(spark, f"{folder}/reviews", reviews),
            lambda: open_business_table(spark, f"{folder}/businesses", businesses),
        )
        docs = self._documents()
        self._profiles = dict(
            zip(
                docs,
                map_concurrently(
                    spark,
                    lambda side: _ProfileVectorStore(f"{folder}/{side}", docs[side]),
                    docs,
                ),
            )
        )
        # Each batch of matches takes the batch id of the last batch of affected ids that it covers.
        self._affected = AppendTable(
            spark, f"{folder}/affected", "side string, id string"
        )
        schema = "user_id string, business_id string, score double"
        self._matches = KeyedTable(
            spark, f"{folder}/matches", schema, ["user_id"], newest_where("score > 0")
        )
        if self._matches.next_number() == 0:
            self._matches.write(
                best_restaurants(
                    *(store.vectors.read() for store in self._profiles.values())
                )
            )

    def _documents(self) -> dict[str, Documents]:
        reviews = self._reviews.read()
        return {
            USER: user_documents(reviews),
            BUSINESS: restaurant_documents(reviews, self._businesses.read()),
        }

    def _log(self, sides: list[str], rows: DataFrame) -> None:
        ids = rows.select(*(F.col(f"{side}_id").alias(side) for side in sides)).unpivot(
            [], sides, "side", "id"
        )
        self._affected.write(
            ids.dropna().distinct(), max(self._affected.next_number(), 1)
        )

    def _log_reviews(self, records: DataFrame) -> None:
        old_rows, new_rows = self._reviews.preview(records)
        self._log([USER, BUSINESS], old_rows.unionByName(new_rows))

    def refresh(self, review_files: DataFrame, business_files: DataFrame) -> None:
        """Apply new files, rebuild the affected profiles and update the matches.

        Only users whose profile or matched restaurant changed are rescored against every restaurant.
        Other users keep their match unless one of the changed restaurants now outranks it.
        """
        self._reviews.merge(review_files, beforehand=self._log_reviews)
        self._businesses.merge(
            business_files, beforehand=partial(self._log, [BUSINESS])
        )
        start_batch = self._matches.next_number()
        end_batch = self._affected.next_number()
        if start_batch >= end_batch:
            return
        affected = materialize(self._affected.read_since(start_batch).distinct())
        docs = self._documents()
        ids = {
            side: affected.filter(F.col("side") == side).select("id") for side in docs
        }
        _, changed_restaurants = map_concurrently(
            self._spark,
            lambda side: self._profiles[side].rebuild(docs[side], ids[side]),
            docs,
        )

        current_matches = self._matches.read()
        stale_users = semi_join(
            current_matches, ids[BUSINESS].toDF("business_id"), "business_id"
        ).selectExpr("user_id AS id")
        stale_users = materialize(stale_users.union(ids[USER]).distinct())
        users, restaurants = map_concurrently(
            self._spark,
            lambda side: materialize(self._profiles[side].vectors.read()),
            docs,
        )
        rescored_matches, incremental_matches = run_concurrently(
            self._spark,
            lambda: best_restaurants(
                join_dimension(users, stale_users, "id", "left_semi"), restaurants
            ),
            lambda: best_restaurants(
                join_dimension(users, stale_users, "id", "left_anti"),
                changed_restaurants,
            ),
        )
        candidates = current_matches.withColumn("new", F.lit(False)).union(
            incremental_matches.withColumn("new", F.lit(True))
        )
        improved_matches = (
            top_scores_per_group(candidates, "user_id", "score", "business_id", 1)
            .filter("new")
            .select(current_matches.columns)
        )
        self._matches.write(
            stale_users.toDF("user_id")
            .join(rescored_matches, "user_id", "left")
            .union(improved_matches),
            end_batch - 1,
        )

    def read(self) -> DataFrame:
        """Return each user's initial and current match, with a ``status`` describing the change."""
        initial_matches = self._matches.read(before=1).selectExpr(
            "user_id", "business_id AS old_business_id"
        )
        profiled = (
            self._documents()[BUSINESS]
            .ids()
            .selectExpr("id AS old_business_id", "true AS profiled")
        )
        joined = join_dimension(
            initial_matches, profiled, "old_business_id", "left"
        ).join(self._matches.read(), "user_id", "full")
        return joined.selectExpr(
            "user_id", "old_business_id", "business_id", "score", _STATUS_EXPR
        )


def refresh_recommendations(
    spark: SparkSession,
    tables: str,
    review_deliveries: str,
    business_deliveries: str,
    folder: str,
) -> None:
    """Refresh stored recommendations from delivered review and business CSV files, without refitting."""
    recommendations = StoredRecommendations(
        folder, *read_tables(spark, tables, "reviews", "businesses")
    )
    recommendations.refresh(
        read_delivery_folder(spark, review_deliveries),
        read_delivery_folder(spark, business_deliveries),
    )
