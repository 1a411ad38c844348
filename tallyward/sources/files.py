"""Read and write CSV and JSON files exchanged with other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.text import null_if_empty
from tallyward.sources.csv_grammar import CsvGrammar, unquoted
from tallyward.sources.csv_records import read_records
from tallyward.sources.filesystem import list_names

CSV_SUFFIX = ".csv"


def write_csv(df: DataFrame, directory: str, name: str, *, sep: str = ",") -> str:
    """Write ``df`` to ``name.csv``, overwriting any previous export, and return its path.

    The output is a directory of part files, each with a header. Values are preserved, including leading and
    trailing whitespace, and embedded quotes are doubled per RFC 4180.
    """
    path = csv_path(directory, name)
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        sep=sep,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # A null in a single-column row would otherwise be written as an empty line, which readers skip.
        quoteAll=len(df.columns) == 1,
    )
    return path


def read_csv(spark: SparkSession, path: str, *, sep: str = ",") -> DataFrame:
    """Read a CSV file or a directory of part files, with all columns as strings and empty fields as null.

    The same grammar applies regardless of file size, delimiter or line ending. Empty lines are skipped, and the
    header must be a single line. A malformed record, an incorrect field count or a mismatched part file header
    raises an error naming the file, rather than shifting or dropping values.
    """
    grammar = CsvGrammar(sep)
    records = read_records(spark, path, grammar)
    fields = F.col("fields")
    field_count = F.array_size("fields")
    expected_count = len(records.columns)
    error_message = F.when(
        fields.isNull(), F.format_string("%s has text after a closing quote", "file")
    ).otherwise(
        F.format_string(
            f"%s has a record of %d fields, not {expected_count}", "file", field_count
        )
    )
    return (
        records.rows.select("file", grammar.fields(F.col("record")).alias("fields"))
        .select(
            F.when(field_count == expected_count, fields)
            .otherwise(F.raise_error(error_message))
            .alias("fields")
        )
        .select(
            *[
                null_if_empty(unquoted(fields[index])).alias(name)
                for index, name in enumerate(records.columns)
            ]
        )
    )


def csv_path(directory: str, name: str) -> str:
    return f"{directory}/{name}{CSV_SUFFIX}"


def list_csv_names(spark: SparkSession, directory: str) -> list[str]:
    """List the CSV file names in a directory, without their extension."""
    return [
        name.removesuffix(CSV_SUFFIX)
        for name in list_names(spark, directory)
        if name.endswith(CSV_SUFFIX)
    ]


def write_json(df: DataFrame, directory: str, name: str) -> DataFrame:
    """Write ``df`` to ``name.json`` in JSON Lines format and return a DataFrame that reads it back."""
    path = f"{directory}/{name}.json"
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.json(path, schema=df.schema, mode="FAILFAST")
