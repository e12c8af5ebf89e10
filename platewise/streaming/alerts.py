"""Alerts for when a user or a restaurant has enough reviews for a profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators.features import USER, stack_vectors
from platewise.operators.filters import positive_user_reviews, restaurant_reviews
from platewise.operators.profiles import BUSY_RESTAURANT_REVIEWS, PROLIFIC_USER_REVIEWS
from platewise.operators.ranking import top_per_group
from platewise.sources.scratch import materialize, scratch_scope
from platewise.sources.stored import AppendTable, KeyedTable, add_up
from platewise.streaming.job import StreamJob, deduplicate_review_stream

_KEY_COLUMNS = ["id", "side"]
_ARRIVAL_SCHEMA = "side string, id string, review_id bigint, received_at timestamp_ntz"


class ThresholdAlerts(StreamJob):
    """Emit one alert when a user's positive review count or a restaurant's review count reaches its threshold.

    The alert identifies the triggering review. Batches are counted in arrival order, and reviews within
    a batch are ordered by ``received_at`` and ``review_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        businesses: DataFrame,
        user_threshold: int = PROLIFIC_USER_REVIEWS,
        business_threshold: int = BUSY_RESTAURANT_REVIEWS,
    ):
        super().__init__(spark, folder)
        self._businesses = businesses
        self._user_reviews = user_threshold
        self._business_reviews = business_threshold
        self._counts = KeyedTable(
            spark,
            f"{folder}/counts",
            "side string, id string, n bigint",
            _KEY_COLUMNS,
            add_up,
        )
        self._alerts = AppendTable(spark, f"{folder}/alerts", _ARRIVAL_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_review_stream(
            stream, "user_id", "business_id", "stars", "received_at"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._announce(self._arrivals(batch), batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _arrivals(self, batch: DataFrame) -> DataFrame:
        return stack_vectors(
            positive_user_reviews(batch).selectExpr(
                "user_id AS id", "review_id", "received_at"
            ),
            restaurant_reviews(batch, self._businesses).selectExpr(
                "business_id AS id", "review_id", "received_at"
            ),
        )

    def _leading(self, arrivals: DataFrame) -> DataFrame:
        """Keep each key's earliest reviews, up to the larger threshold. Later ones cannot trigger an alert."""
        max_threshold = max(self._user_reviews, self._business_reviews)
        return top_per_group(
            arrivals, _KEY_COLUMNS, ["received_at", "review_id"], max_threshold
        )

    def _announce(self, arrivals: DataFrame, batch_id: int) -> None:
        increments = materialize(
            arrivals.groupBy(_KEY_COLUMNS).agg(F.count("*").alias("n"))
        )
        ranked = self._leading(arrivals).join(
            self._counts.read_keys(increments, before=batch_id), _KEY_COLUMNS, "left"
        )
        threshold = F.when(F.col("side") == USER, self._user_reviews).otherwise(
            self._business_reviews
        )
        self._alerts.write(
            ranked.filter(F.zeroifnull("n") + F.col("place") == threshold), batch_id
        )
        self._counts.write(increments, batch_id)


class BacklogAlerts(ThresholdAlerts):
    """Emit threshold alerts from a backlog whose files may be out of order, for use with ``catch_up``.

    Each batch only stages its earliest reviews, since a later batch may contain earlier ones. Alerts are emitted
    once the backlog is read, so its size affects neither the result nor the progress lost on interruption.
    """

    @property
    def _waiting(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/waiting", _ARRIVAL_SCHEMA)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._waiting.write(self._leading(self._arrivals(batch)), batch_id)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        super().catch_up(stream)
        # First finish any run interrupted between writing its alerts and its counts, to avoid duplicate alerts.
        for end in (self._alerts.next_number(), self._waiting.next_number()):
            if (start := self._counts.next_number()) < end:
                with scratch_scope(self.spark):
                    self._announce(self._waiting.read_since(start, before=end), end - 1)
        return self.result()
