"""Readers for the shops' CSV exports. Each is a file or directory of files with headers and RFC 4180 quoting.

Purchase and customer records have no free text, so they are parsed line by line and large files are splittable;
a quoted line break fails the load. ``multiline`` allows quoted line breaks, but each file is read by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.functions.parsing import empty_as_null
from tillwise.sources import files
from tillwise.sources.tables import ARTICLES, CUSTOMERS, InputError, require_columns

# The file names in an export directory, and the fields of a purchase record.
PURCHASE_EXPORT = "transactions_train.csv"
ARTICLE_EXPORT = "articles.csv"
CUSTOMER_EXPORT = "customers.csv"
PURCHASE_FIELDS = ("t_dat", "customer_id", "article_id", "price", "sales_channel_id")

# A doubled quote is the only escape sequence; by default the parser would also drop backslashes and NULs.
# With enforceSchema off, a file whose header differs from the schema fails the job instead of being misread.
# With column pruning off, the parser detects records whose field count differs from the header's.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": False,
    "columnPruning": False,
    "columnNameOfCorruptRecord": "_misshapen",
    "recursiveFileLookup": True,
}


def resolve_export_path(spark: SparkSession, raw_dir: str, name: str) -> str:
    """Return the path of an export, raising ``InputError`` if it does not exist."""
    path = f"{raw_dir}/{name}"
    if not files.exists(spark, path):
        raise InputError(f"An export is missing: nothing at {path}")
    return path


def parse_csv(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    header: Sequence[str],
    multiline: bool,
) -> DataFrame:
    """Read every field as a string, so that ids keep their leading zeros and invalid values can be reported.

    Without ``multiline``, a quoted line break splits a record into fragments, and the first may look valid. One
    fragment has too few fields and an unbalanced quote, which fails the job instead of loading a partial record.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in [*header, "_misshapen"]]
    )
    parsed = reader.options(**CSV_OPTIONS, multiLine=multiline).schema(schema).csv(path)
    if multiline:
        return parsed
    has_balanced_quotes = (
        F.zeroifnull(F.regexp_count("_misshapen", F.lit('"'))) % 2 == 0
    )
    message = F.format_string(
        "A quote is left open; pass --multiline if fields span lines. Near: %s",
        "_misshapen",
    )
    return parsed.filter(F.assert_true(has_balanced_quotes, message).isNull())


def read_purchase_export(
    spark: SparkSession, raw_dir: str, multiline: bool = False
) -> DataFrame:
    """Read the purchase records as strings, each with its source file name."""
    path = resolve_export_path(spark, raw_dir, PURCHASE_EXPORT)
    return select_purchase_records(
        _read_csv(spark, path, PURCHASE_FIELDS, multiline), path
    )


def select_purchase_records(parsed: DataFrame, root: str) -> DataFrame:
    """Select the purchase fields and the export's name from CSV rows read by :func:`parse_csv`.

    ``has_extra_fields`` flags records like ``...,9,99,1``, where an unquoted comma has shifted the values.
    """
    *_, last_field, _ = parsed.columns
    has_extra_fields = (
        F.col("_misshapen").isNotNull() & F.col(f"`{last_field}`").isNotNull()
    )
    name = _export_name(parsed.sparkSession, root)
    return parsed.select(
        name.alias("export_file"),
        *PURCHASE_FIELDS,
        has_extra_fields.alias("has_extra_fields"),
    )


def read_article_export(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read article ids and product groups. Always uses multiline mode, since descriptions may span lines."""
    columns = list(ARTICLES.types)
    return _read_csv(
        spark,
        resolve_export_path(spark, raw_dir, ARTICLE_EXPORT),
        columns,
        multiline=True,
    ).select(*columns)


def read_customer_export(
    spark: SparkSession, raw_dir: str, text_ids: bool = False, multiline: bool = False
) -> DataFrame:
    """Read and cast the customer export without cleaning it. An id or age that cannot be cast fails the job."""
    records = _read_csv(
        spark,
        resolve_export_path(spark, raw_dir, CUSTOMER_EXPORT),
        list(CUSTOMERS.types),
        multiline,
    )
    return records.select(
        empty_as_null("customer_id")
        .cast("string" if text_ids else "bigint")
        .alias("customer_id"),
        # Cast via double: tools that represent missing ages as NaN write ages as floats, such as "49.0".
        empty_as_null("age").cast("double").cast("int").alias("age"),
        empty_as_null("club_member_status").alias("club_member_status"),
    )


def _export_name(spark: SparkSession, root: str) -> Column:
    """Return a record's source export name: the file, or directory of part files, directly under ``root``."""
    uri = F.col("_metadata.file_path")
    # "scheme:/a/b" has one slash per path component; an authority, as in "scheme://host/a/b", adds two.
    slash_count = files.depth(spark, root) + 2
    export_path = F.when(
        uri.contains("://"), F.substring_index(uri, "/", slash_count + 2)
    )
    name = F.substring_index(
        export_path.otherwise(F.substring_index(uri, "/", slash_count)), "/", -1
    )
    return F.when(
        name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)


def _read_csv(
    spark: SparkSession, path: str, required_columns: Sequence[str], multiline: bool
) -> DataFrame:
    header = (
        spark.read.options(**CSV_OPTIONS, multiLine=multiline)
        .csv(path, inferSchema=False)
        .columns
    )
    require_columns(header, required_columns, path)
    return parse_csv(spark.read, path, header, multiline)
