"""DataFrame helpers for adding columns without name collisions and materializing intermediate results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.sources.scratch import materialize, materialize_with_cleanup


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and add its fields as columns, replacing any with the same name."""
    tmp_col = unique_column_name(df, "_fields")
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {name: tmp_df[tmp_col][name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def left_join_on_keys(df: DataFrame, lookup_df: DataFrame, **keys: Column) -> DataFrame:
    """Left join ``lookup_df`` and add its non-key columns. ``keys`` maps its join keys to expressions on ``df``."""
    left_cols = {name: unique_column_name(df, f"_own_{name}") for name in keys}
    right_cols = {
        name: unique_column_name(df, f"_found_{name}") for name in lookup_df.columns
    }
    keyed = df.withColumns({left_cols[name]: key for name, key in keys.items()})
    joined = keyed.join(
        lookup_df.toDF(*right_cols.values()),
        [F.col(left_cols[name]) == F.col(right_cols[name]) for name in keys],
        "left",
    )
    value_cols = {
        name: F.col(alias) for name, alias in right_cols.items() if name not in keys
    }
    return joined.withColumns(value_cols).drop(
        *left_cols.values(), *right_cols.values()
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and free its shuffle files so they don't accumulate across job steps."""
    return materialize(df)


def store_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it stored."""
    return materialize_with_cleanup(spark, build_df)
