"""Scans of the review-site tables from a folder of Parquet files.

Every reader applies the declared schema (see :mod:`revmine.sources.schemas`),
so Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmine.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_source(folder: str, name: str) -> str:
    """A path pattern a file stream source can watch for table ``name``.

    File stream sources watch a folder or a glob, not a single file, so the
    pattern matches the table's file (or folder of parts) and nothing else.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` under its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews")


def read_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "businesses")


def read_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "interactions")


def read_raw_ratings(spark: SparkSession, folder: str, split: str) -> DataFrame:
    """``split`` is ``train`` or ``test``."""
    return read_table(spark, folder, f"{split}_ratings")


def read_json_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """JSON-lines export of ``reviews`` or ``businesses`` under its declared schema.

    ``FAILFAST`` makes a malformed line or a value of the wrong type fail the
    scan instead of turning into nulls.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).option("mode", "FAILFAST").json(path)


def read_csv_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """CSV export of ``interactions`` or a rating file, with a header line.

    Columns are found by their names in the header, in any order; others are
    ignored. A value may be quoted, with quotes doubled inside, and may then hold
    commas and line breaks. The first header line is skipped by the reader; header
    lines repeated where exports were concatenated are later dropped by the
    cleaning steps. Values stay text until cast (ratings are parsed by the rating
    cleaner). As values may span lines, a file isn't split over tasks: export
    large tables as several files.
    """
    options = {"header": True, "mode": "FAILFAST", "multiLine": True, "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    return spark.read.options(**options).csv(path).select(*TABLE_SCHEMAS[name].fieldNames())
