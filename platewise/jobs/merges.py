"""Upsert delivered files into stored tables.

Each stored row tracks its source record, and the latest record per key takes precedence. Merges are
therefore order-independent and idempotent, and an interrupted merge can be rerun. Processed files
are tracked so they are not parsed or written again.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators.documents import user_documents
from platewise.operators.features import term_frequency
from platewise.operators.filters import deduplicate_reviews
from platewise.operators.joins import semi_join
from platewise.operators.ranking import top_per_group
from platewise.sources.deliveries import (
    business_records,
    read_delivery_folder,
    review_records,
)
from platewise.sources.scratch import materialize
from platewise.sources.stored import (
    BATCH,
    AppendTable,
    KeyedTable,
    keep_newest,
    newest_where,
)
from platewise.sources.tables import read_table

# Initial rows have a null version, and nulls sort first, so any delivered record supersedes them.
VERSION_COLUMNS = ("received_at", "file_id", "record_no")

_VERSION_SCHEMA = "received_at timestamp_ntz, file_id bigint, record_no bigint"
_ORIGIN_EXPR = "CASE WHEN file_id IS NULL THEN 'kept' WHEN at_start THEN 'updated' ELSE 'inserted' END AS origin"


def _keep_latest_version(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return keep_newest(rows, key, VERSION_COLUMNS, at_start=F.bool_or("at_start"))


class UpsertTable:
    """A stored table updated by upserting deliveries, with a quarantine table for invalid records."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        key_type: str,
        fields: Sequence[str],
        parse: Callable[[DataFrame], DataFrame],
    ):
        self.key = key
        self.fields = list(fields)
        self._parse = parse
        self._applied = AppendTable(
            spark, f"{folder}/files", "file_id bigint, received_at timestamp_ntz"
        )
        schema = ", ".join(
            [
                f"{key} {key_type}",
                *(f"{name} string" for name in fields),
                _VERSION_SCHEMA,
                "at_start boolean",
            ]
        )
        self.table = KeyedTable(
            spark, f"{folder}/table", schema, [key], _keep_latest_version
        )
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/quarantine",
            "file_id bigint, record_no bigint, problem string, record string",
            ["file_id", "record_no"],
        )

    def start_from(self, rows: DataFrame) -> None:
        """Write the initial rows, one per key, unless the table already exists."""
        unversioned = rows.withColumns(
            {**dict.fromkeys(VERSION_COLUMNS, F.lit(None)), "at_start": F.lit(True)}
        )
        self.table.write(unversioned, 0)

    def _winners(self, records: DataFrame) -> DataFrame:
        valid = records.filter("problem IS NULL").select(
            self.key, *self.fields, *VERSION_COLUMNS, F.lit(False).alias("at_start")
        )
        return _keep_latest_version(valid, [self.key])

    def apply(self, records: DataFrame, batch_id: int | None = None) -> None:
        """Upsert valid records and quarantine the rest. ``records`` must be parsed and materialized."""
        self.quarantine.write(records.filter("problem IS NOT NULL"), batch_id)
        self.table.write(self._winners(records), batch_id)

    def merge(
        self, files: DataFrame, beforehand: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Apply any unprocessed files. The ``beforehand`` hook receives their records before the table is updated."""
        new_files = files.join(self._applied.read(), self._applied.columns, "left_anti")
        if new_files.isEmpty():
            return
        records = materialize(self._parse(new_files))
        if beforehand:
            beforehand(records)
        self.apply(records)
        self._applied.write(new_files)

    def preview(self, records: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the current and post-upsert rows for the keys in ``records``, without modifying the table."""
        latest_records = self._winners(records)
        current_rows = self.table.read_keys(records)
        return current_rows, _keep_latest_version(
            current_rows.unionByName(latest_records), [self.key]
        )

    def read(self) -> DataFrame:
        """Return the current rows with their ``origin``: kept, updated or inserted."""
        return self.table.read().selectExpr(self.key, *self.fields, _ORIGIN_EXPR)


def open_review_table(
    spark: SparkSession, folder: str, reviews: DataFrame | None = None
) -> UpsertTable:
    """Open the review table in ``folder``. A new table is initialized from deduplicated ``reviews``, if given."""
    fields = ("user_id", "business_id", "stars", "text")
    table = UpsertTable(spark, folder, "review_id", "bigint", fields, review_records)
    if reviews is not None:
        table.start_from(deduplicate_reviews(reviews, *fields))
    return table


def open_business_table(
    spark: SparkSession, folder: str, businesses: DataFrame | None = None
) -> UpsertTable:
    """Open the business table in ``folder``. A new table is initialized from each business's first row, if given."""
    fields = ("name", "city", "is_open", "categories")
    table = UpsertTable(
        spark, folder, "business_id", "string", fields, business_records
    )
    if businesses is not None:
        table.start_from(
            top_per_group(
                businesses,
                "business_id",
                [F.asc_nulls_last(name) for name in fields],
                1,
            )
        )
    return table


def merge_reviews(reviews: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Upsert review deliveries into the table in ``folder``, initialized from ``reviews``."""
    table = open_review_table(reviews.sparkSession, folder, reviews)
    table.merge(files)
    return table.read()


def merge_businesses(businesses: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Upsert business deliveries into the table in ``folder``, initialized from each business's first row."""
    table = open_business_table(businesses.sparkSession, folder, businesses)
    table.merge(files)
    return table.read()


def _collapse_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    return keep_newest(changes, key, n_before=F.min_by("n_before", BATCH))


class UserTermCounts:
    """Stored reviews, per-user word counts over positive reviews, and a changelog of those counts."""

    def __init__(self, spark: SparkSession, folder: str):
        self._reviews = open_review_table(spark, f"{folder}/reviews")
        key = ["user_id", "word"]
        schema = "user_id string, word string"
        self._counts = KeyedTable(
            spark, f"{folder}/counts", f"{schema}, n bigint", key, newest_where("n > 0")
        )
        self._changes = KeyedTable(
            spark,
            f"{folder}/changes",
            f"{schema}, n_before bigint, n_after bigint",
            key,
            _collapse_changes,
        )

    @staticmethod
    def _count(reviews: DataFrame) -> DataFrame:
        return term_frequency(user_documents(reviews)).rows.toDF("user_id", "word", "n")

    def start_from(self, reviews: DataFrame) -> None:
        """Write the initial reviews and their counts, unless they already exist."""
        self._reviews.start_from(deduplicate_reviews(reviews, *self._reviews.fields))
        if self._counts.next_number() == 0:
            self._counts.write(self._count(self._reviews.read()))

    def refresh(self, files: DataFrame) -> DataFrame:
        """Apply deliveries, recomputing counts only for the previous and new authors of the delivered reviews.

        Returns every count that differs from its initial value, as ``n_before`` and ``n_after``. Changes are
        written first, then counts, then reviews, so a rerun after an interruption returns the same result.
        """
        self._apply_stored_changes()
        self._reviews.merge(files, beforehand=self._recount)
        return self._changes.read().filter("n_before != n_after")

    def _recount(self, records: DataFrame) -> None:
        old_rows, new_rows = map(materialize, self._reviews.preview(records))
        # An interrupted run may have counted a record that is now superseded, so recount every referenced author.
        authors = old_rows.select("user_id").union(records.select("user_id"))
        unchanged_rows = semi_join(self._reviews.table.read(), authors, "user_id").join(
            new_rows, "review_id", "left_anti"
        )
        old_counts = self._counts.read_keys(authors).withColumnRenamed("n", "n_before")
        new_counts = self._count(
            unchanged_rows.unionByName(new_rows)
        ).withColumnRenamed("n", "n_after")
        changes = (
            old_counts.join(new_counts, self._counts.key, "full")
            .fillna(0)
            .filter("n_before != n_after")
        )
        self._changes.write(changes, self._counts.next_number())
        self._apply_stored_changes()

    def _apply_stored_changes(self) -> None:
        if self._changes.next_number() > self._counts.next_number():
            self._counts.write(
                self._changes.read_last().withColumnRenamed("n_after", "n")
            )

    def read(self) -> DataFrame:
        """Return ``user_id``, ``word`` and ``n``, excluding counts that have dropped to zero."""
        return self._counts.read()


def merge_review_files(
    spark: SparkSession, tables: str, deliveries: str, folder: str
) -> None:
    """Upsert a directory of delivered review CSV files into a stored copy of the reviews."""
    merge_reviews(
        read_table(spark, tables, "reviews"),
        read_delivery_folder(spark, deliveries),
        folder,
    )


def merge_business_files(
    spark: SparkSession, tables: str, deliveries: str, folder: str
) -> None:
    """Upsert a directory of delivered business CSV files into a stored copy of the businesses."""
    merge_businesses(
        read_table(spark, tables, "businesses"),
        read_delivery_folder(spark, deliveries),
        folder,
    )


def refresh_user_term_counts(
    spark: SparkSession, tables: str, deliveries: str, folder: str
) -> None:
    """Incrementally update stored user word counts from a directory of delivered review CSV files."""
    counts = UserTermCounts(spark, folder)
    counts.start_from(read_table(spark, tables, "reviews"))
    counts.refresh(read_delivery_folder(spark, deliveries))
