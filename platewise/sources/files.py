"""Readers and writers for plain text and CSV with a header. Writers never modify an existing path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.csv_text import DOUBLED_QUOTES, has_unbalanced_quotes


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    multiline: bool = False,
    escape: str = DOUBLED_QUOTES,
) -> DataFrame:
    """Read CSV with a header. The default of one record per line lets Spark split large files.

    Without a schema the header names the columns and all are strings. With one, each file's header
    must match it. Empty fields are null. An unescaped quote or a wrong number of fields fails the read.
    """
    # charToEscapeQuoteEscaping defaults to NUL, which would drop NUL characters from the text.
    reader = spark.read.options(escape=escape, charToEscapeQuoteEscaping=escape)
    # Disable column pruning, since the reader must parse every column to validate the field count.
    reader = reader.options(
        mode="FAILFAST", unescapedQuoteHandling="RAISE_ERROR", columnPruning=False
    )
    return reader.csv(
        path, schema=schema, header=True, multiLine=multiline, enforceSchema=False
    )


def read_csv_multiline(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    escape: str = DOUBLED_QUOTES,
) -> DataFrame:
    """Read CSV with a header, allowing quoted fields to span lines. Each file is read by one task."""
    return read_csv(spark, path, schema, multiline=True, escape=escape)


def read_validated_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    escape: str = DOUBLED_QUOTES,
    line_per_record: bool = False,
) -> DataFrame:
    """Validate and read a job's CSV input with a header, splitting files across tasks unless records span lines.

    A first pass over the lines counts quotes. It rejects a file truncated inside a quoted value, which
    Spark would treat as complete. With ``line_per_record``, it also rejects files with multiline records.
    """
    lines = spark.read.text(path).filter(has_unbalanced_quotes("value", escape))
    by_file = lines.groupBy(F.col("_metadata.file_path").alias("file")).count()
    multiline_file, truncated_file = by_file.selectExpr(
        "min(file)", "min(file) FILTER (WHERE count % 2 = 1)"
    ).first()
    if truncated_file:
        raise ValueError(
            f"{truncated_file} leaves a quote open; it is cut off, or its escape character is not {escape}"
        )
    if multiline_file and line_per_record:
        raise ValueError(f"{multiline_file} has records that span lines")
    return read_csv(
        spark, path, schema, multiline=multiline_file is not None, escape=escape
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files with headers that round-trips losslessly through ``read_csv_multiline``."""
    df.write.csv(
        path,
        header=True,
        escape=DOUBLED_QUOTES,
        quoteAll=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read the text files at ``path`` as one row per line."""
    return spark.read.text(path).select(F.col("value").alias(column))


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    df.select(column).dropna().write.text(path)


def write_rows_text(
    df: DataFrame, path: str, columns: Sequence[str] | None = None
) -> None:
    """Write one ``[a,b,c]`` line per row, without escaping and with nulls rendered as ``null``."""
    columns = columns or df.columns
    df.select(
        F.format_string(f"[{','.join(['%s'] * len(columns))}]", *columns)
    ).write.text(path)


def write_counts_text(counts: DataFrame, path: str, files: int = 1) -> None:
    """Write ``(word,count)`` lines. Only the formatted lines are repartitioned, so counting stays parallel."""
    counts.select(F.format_string("(%s,%d)", "word", "n")).repartition(
        files
    ).write.text(path)


def read_counts_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``(word,count)`` lines into ``word`` and ``n`` columns."""
    pattern = r"\A\((.*),([0-9]+)\)\z"
    return read_lines(spark, path).select(
        F.regexp_extract("line", pattern, 1).alias("word"),
        F.regexp_extract("line", pattern, 2).cast("bigint").alias("n"),
    )
