"""Profiles as the numbered rows of one sparse matrix, held as ``row``, ``col`` and ``value``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise import settings
from platewise.operators.documents import Documents
from platewise.operators.features import stack_vectors
from platewise.operators.joins import join_dimension
from platewise.operators.ranking import assign_index
from platewise.sources.scratch import materialize

# An entry takes 16 bytes, and no row of a table can exceed 2 GB.
MAX_ROW_ENTRIES = 130_000_000


def index_profiles(users: Documents, businesses: Documents) -> DataFrame:
    """Give each ``id`` its ``side`` and ``idx``: users from 0, then businesses, each in id order."""
    return assign_index(
        stack_vectors(users.ids(), businesses.ids()), [F.desc("side"), "id"]
    )


def number_vectors(vectors: DataFrame, index: DataFrame, side: str) -> DataFrame:
    """Replace the ``id`` of one side's vectors by their position in the index."""
    positions = index.filter(F.col("side") == side).select("id", "idx")
    return (
        join_dimension(vectors, positions, "id")
        .withColumn("id", F.col("idx"))
        .drop("idx")
    )


def resolve_indices(pairs: DataFrame, index: DataFrame, **positions: str) -> DataFrame:
    """Map positions back to ids: ``user_id="user_idx"`` adds the id that ``user_idx`` stands for."""
    for name, position in positions.items():
        ids = index.select(F.col("idx").alias(position), F.col("id").alias(name))
        pairs = join_dimension(pairs, ids, position, costly=True)
    return pairs


def transpose(matrix: DataFrame) -> DataFrame:
    """Swap the coordinates of every entry. No data moves until rows are packed."""
    return matrix.selectExpr("col AS row", "row AS col", "value")


def row_segments(matrix: DataFrame) -> DataFrame:
    """Pack entries into ascending ``positions`` and their ``values``, per ``row`` and ``segment``.

    A segment spans a fixed range of whole-numbered columns, so it fits a task however long the row is.
    """
    segment = F.expr(f"col div {settings.SEGMENT_POSITIONS.of(matrix.sparkSession)}")
    entries = F.sort_array(F.collect_list(F.struct("col", "value"))).alias("entries")
    packed = (
        matrix.withColumn("segment", segment).groupBy("row", "segment").agg(entries)
    )
    return packed.selectExpr(
        "row", "segment", "entries.col AS positions", "entries.value AS values"
    )


def whole_rows(segments: DataFrame) -> DataFrame:
    """Put each row's sorted segments end to end, for readers that need a row as one value.

    A row that cannot fit one is refused rather than cut short.
    """
    segments = materialize(segments.withColumn("n", F.size("positions")))
    if (
        oversized := segments.groupBy("row")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > MAX_ROW_ENTRIES)
        .first()
    ):
        raise ValueError(
            f"row {oversized['row']!r} has {oversized['n']} entries; keep it in segments"
        )
    parts = F.sort_array(
        F.collect_list(F.struct("segment", "positions", "values"))
    ).alias("parts")
    return (
        segments.groupBy("row")
        .agg(parts)
        .selectExpr(
            "row",
            "flatten(parts.positions) AS positions",
            "flatten(parts.values) AS values",
        )
    )
