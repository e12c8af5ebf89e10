"""Compare corpus queries that have exact results against their reference SQL."""

import duckdb
import pyarrow as pa
import pytest

from platewise.llm import queries, queries_sql
from tests.comparing import assert_same_table


@pytest.mark.parametrize(
    "query", [queries.remove_shared_passages, queries.group_near_duplicates]
)
def test_query_matches_reference_sql_on_sample_data(spark, sample_folder, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_folder}/documents.parquet'"
        )
        expected = pa.table(
            connection.sql(getattr(queries_sql, f"{query.__name__.upper()}_SQL"))
        )
    assert_same_table(query(spark, sample_folder).toArrow(), expected)
