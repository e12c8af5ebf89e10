"""Tests for file I/O, scratch tables, materialization and table writes."""

import itertools
import os
import re
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from platewise.sources import files, scratch
from platewise.sources.deliveries import read_delivery_folder, review_records
from platewise.sources.scratch import (
    materialize,
    materialize_with_metrics,
    rolling_scratch,
    scratch_scope,
    get_checkpoint_folder,
)
from platewise.sources.tables import write_with_quarantine
from tests.comparing import read_output_lines, rows, table
from tests.made_up import REVIEW_HEADER

QUOTED_CSV = (
    'id,name\n1,"""Taco Town"""\n2,"line one\nline two"\n3,"say ""hi"", ok"\n4,\n5,""\n'
)
EDGE_CASE_FIELDS = st.none() | st.text(
    st.sampled_from(list("a ,\"\\\r\n\t#'\x00\ufeff\u00a0é😋")), max_size=6
)


def test_only_multiline_csv_reader_supports_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "names.csv").write_text(QUOTED_CSV)
    assert rows(files.read_csv_multiline(spark, str(tmp_path))) == [
        ("1", '"Taco Town"'),
        ("2", "line one\nline two"),
        ("3", 'say "hi", ok'),
        ("4", None),
        ("5", None),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_csv(spark, str(tmp_path)).collect()
    with pytest.raises(ValueError, match="span lines"):
        files.read_validated_csv(spark, str(tmp_path), line_per_record=True)


def test_large_csv_with_single_line_records_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "id,name\n" + "".join(f'{n},"a ""{n}"", b"\n' for n in range(5000))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    df = files.read_validated_csv(
        spark, str(tmp_path), "id int, name string", line_per_record=True
    )
    assert rows(df) == [(n, f'a "{n}", b') for n in range(5000)]
    assert df.select(F.spark_partition_id()).distinct().count() >= 5


def test_spark_default_csv_dialect_requires_backslash_escape(spark, tmp_path):
    df = table(spark, "id string, text string", ("1", 'said "great", then left happy'))
    path = str(tmp_path / "out")
    df.write.csv(path, header=True)
    assert rows(files.read_validated_csv(spark, path, escape="\\")) == rows(df)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_validated_csv(spark, path).select("id").collect()


def test_short_values_round_trip_with_backslash_escapes(spark, tmp_path):
    values = [
        "".join(chars)
        for n in range(1, 6)
        for chars in itertools.product('a ,"\\\r\n', repeat=n)
    ]
    for name, case_values in {
        "spanning": values,
        "plain": [value for value in values if value.isprintable()],
    }.items():
        quoted = [
            '"' + re.sub(r'(["\\])', r"\\\1", value) + '"' for value in case_values
        ]
        (tmp_path / name).write_bytes(
            "".join(["a,b\n", *(f"{field},{field}\n" for field in quoted)]).encode()
        )
        actual_df = files.read_validated_csv(
            spark, str(tmp_path / name), "a string, b string", escape="\\"
        )
        assert rows(actual_df) == sorted(zip(case_values, case_values))


# These records are intentionally malformed.
@pytest.mark.parametrize(
    "record", ['2,"cut of', '2,"cut\noff\n', "2", "2,b,c", '2,"a"b"c"']
)
def test_validated_csv_reader_raises_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "broken.csv").write_text(f"id,text\n1,a\n{record}")
    with pytest.raises(Exception, match="quote open|FAILED_READ_FILE"):
        files.read_validated_csv(spark, str(tmp_path)).select("id").collect()


@given(
    st.lists(st.tuples(EDGE_CASE_FIELDS, EDGE_CASE_FIELDS), min_size=150, max_size=150),
    st.integers(1, 3),
)
@example(
    [("a", "b"), ("\r", "\r\n"), (None, None), ("x" * 3_000_000, '""'), (" ", "\\")], 1
)
def test_csv_round_trip_changes_only_empty_strings(
    spark, tmp_path_factory, values, num_partitions
):
    path = str(tmp_path_factory.mktemp("csv") / "out")
    columns = [pa.array(column, pa.string()) for column in zip(*values)]
    df = spark.createDataFrame(pa.table(columns, names=["a", "b"]))
    files.write_csv(df.repartition(num_partitions), path)
    assert rows(files.read_csv_multiline(spark, path, "a string, b string")) == rows(
        df.replace("", None)
    )


def test_text_formats(spark, tmp_path):
    files.write_rows_text(
        table(spark, "a string, b int", ("x,y", 1), (None, 2)), str(tmp_path / "rows")
    )
    files.write_counts_text(
        table(spark, "word string, n bigint", ("a", 2), ("", 1)),
        str(tmp_path / "counts"),
    )
    assert read_output_lines(tmp_path / "rows") == ["[null,2]", "[x,y,1]"]
    assert read_output_lines(tmp_path / "counts") == ["(,1)", "(a,2)"]
    assert len(list((tmp_path / "counts").glob("part-*"))) == 1


@pytest.mark.parametrize(
    "write", [files.write_csv, files.write_rows_text, files.write_counts_text]
)
def test_writers_raise_if_path_exists(spark, tmp_path, write):
    with pytest.raises(AnalysisException, match="already exists"):
        write(table(spark, "word string, n bigint", ("a", 2)), str(tmp_path))


def test_bad_records_are_quarantined_with_reason_without_affecting_other_files(
    spark, tmp_path
):
    # The first file is intentionally malformed.
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "1.csv").write_text(
        f'{REVIEW_HEADER}\nx,u,b,5,t,\n1,u\n2,u,b,5,"never closed\n3,u,b,5,t,\n'
    )
    (inbox / "2.csv").write_text(f'{REVIEW_HEADER}\n4,u,b,5,"a\n""b""",\n')
    records = review_records(read_delivery_folder(spark, str(inbox)))
    accepted, quarantined = write_with_quarantine(
        records, str(tmp_path / "out"), "problem IS NULL"
    )
    assert rows(accepted, "review_id", "text", "posted_at") == [(4, 'a\n"b"', None)]
    assert rows(quarantined, "record_no", "problem", "record") == [
        (1, "unusable_id", "x,u,b,5,t,"),
        (2, "wrong_field_count", "1,u"),
        (3, "broken_quotes", '2,u,b,5,"never closed\n3,u,b,5,t,'),
    ]


def test_scratch_scope_uses_checkpoint_folder_and_deletes_only_its_own_tables(spark):
    def materialize_and_get_path(df) -> str:
        return urlparse(materialize(df).inputFiles()[0]).path

    unscoped_path = materialize_and_get_path(spark.range(3))
    with scratch_scope(spark):
        scoped_path = materialize_and_get_path(spark.range(3))
    assert scoped_path.startswith(urlparse(get_checkpoint_folder(spark)).path)
    assert os.path.exists(unscoped_path) and not os.path.exists(scoped_path)


def test_rolling_scratch_retains_only_last_two_iterations(spark):
    written_paths = []
    with rolling_scratch(spark) as start_iteration:
        for _ in range(4):
            start_iteration()
            written_paths.append(
                urlparse(materialize(spark.range(3)).inputFiles()[0]).path
            )
    assert list(map(os.path.exists, written_paths)) == [False, False, True, True]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_metrics_default_to_zero_for_empty_input(spark):
    assert materialize_with_metrics(spark.range(4), total=F.sum("id"))[1] == {
        "total": 6
    }
    assert materialize_with_metrics(spark.range(4).limit(0), total=F.sum("id"))[1] == {
        "total": 0
    }


def test_shuffle_cleanup_is_enabled_during_materialization_and_overlapping_scopes(
    spark,
):
    spark.conf.set(scratch.SHUFFLE_CLEANUP, "false")

    @F.udf("string")
    def get_task_property(name):
        return TaskContext.get().getLocalProperty(name)

    property_df = spark.range(1).select(
        get_task_property(F.lit(scratch.SHUFFLE_CLEANUP)).alias("value")
    )
    assert rows(materialize(property_df)) == [("true",)]
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(scratch.freeing_shuffles(spark))
        second.enter_context(scratch.freeing_shuffles(spark))
        first.close()
        assert spark.conf.get(scratch.SHUFFLE_CLEANUP) == "true"
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP) == "false"


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_paths = []

    def build_result():
        intermediate_df = materialize(spark.range(5))
        intermediate_paths.extend(
            urlparse(uri).path for uri in intermediate_df.inputFiles()
        )
        return intermediate_df.agg(F.sum("id").alias("total"))

    assert rows(scratch.materialize_with_cleanup(spark, build_result)) == [(10,)]
    assert intermediate_paths and not any(map(os.path.exists, intermediate_paths))
