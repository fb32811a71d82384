"""Tables of a landing area kept as Parquet, one folder per table set.

* ``feeds`` -- one row per feed: file pattern, destination table, error folder.
* ``delivered_files`` -- one row per file a listing found.
* ``feed_lines`` -- one row per text line of a delivered file, with the
  relay's arrival stamp.
* ``loaded_events`` -- rows already in a destination table.
* ``error_lines`` -- lines of dead-letter files left by earlier runs.

Readers select only the columns asked for, so Parquet reads no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession



def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def feed_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines", *columns)


def delivered_files(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivered_files", *columns)


def feeds(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "feeds", *columns)


def loaded_events(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "loaded_events", *columns)


def error_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "error_lines", *columns)


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents", *columns)
