"""Scans of landed tables, checked against their declared schema.

A folder of landed tables holds one Parquet dataset per table, named
``<table>.parquet``.
"""

from __future__ import annotations

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelens import schemas
from ratelens.functions.charsets import charset_of, decode_body
from ratelens.operators.joins import small_dimension


PAGE_PARTITIONS = "spark.ratelens.page.partitions"
# (id, place) pairs of this number take some 100 MB on each executor
MOST_REPEATED_PAGES = 2_000_000
# Spark counts 4 MB for opening a file, which would leave some 30 page files to a task
PAGE_FILES_PER_TASK = 500


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema, which is never inferred.

    A file that lacks a column, or has it with another type, fails the read, and so
    does a NULL in a required column (``schemas.REQUIRED``). Parquet keeps the number of NULLs of each row group in the file
    footer, so the check reads no values of sound files. Page bodies are checked as they
    are used, since not every writer counts NULLs of long values.
    """
    path = table_path(folder, name)
    table = spark.read.schema(schemas.LANDED[name]).parquet(path)
    required = schemas.REQUIRED[name]
    any_null = reduce(or_, [F.col(c).isNull() for c in required if c != "html"])
    if not table.where(any_null).limit(1).isEmpty():
        raise ValueError(f"{path}: a file lacks one of the columns {required} or has NULLs in it")
    for name in lacking_columns(spark, path, [f for f in table.schema if f.name not in required]):
        raise ValueError(f"{path}: a file lacks the column {name}")
    if "html" in required:
        missing = F.raise_error(F.lit(f"{path}: a file lacks the column html or has NULLs in it")).cast("string")
        table = table.withColumn("html", F.coalesce("html", missing))
    return table


def lacking_columns(spark: SparkSession, path: str, optional: list[T.StructField]) -> list[str]:
    """Those of the given columns that some file does not have.

    They are read with a default value, which Spark gives only for a column that a
    file lacks, and searched for it. Files that have the column are skipped by their statistics.
    """
    default = {f.name: schemas.ABSENT[f.dataType.simpleString()] for f in optional}
    fields = [T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": default[f.name], "CURRENT_DEFAULT": default[f.name]}) for f in optional]
    return [f.name for f in fields if not spark.read.schema(T.StructType([f])).parquet(path).where(F.col(f.name) == F.expr(default[f.name])).limit(1).isEmpty()]


def read_pages(spark: SparkSession, folder: str, name: str = "rate_pages") -> DataFrame:
    """Landed pages (rate or directory) with the declared schema, every stored row kept."""
    return read_landed(spark, folder, name)


def decode_pages(bodies: DataFrame) -> DataFrame:
    """Pages given as bytes (page_id, content) as text: page_id, charset and html.

    Each page's encoding is worked out from its bytes; see ``functions.charsets``.
    A byte order mark is not part of the text.
    """
    named = bodies.select("page_id", "content", charset_of(F.col("content")).alias("charset"))
    return named.select("page_id", "charset", decode_body(F.col("content"), F.col("charset")).alias("html"))


def read_page_files(spark: SparkSession, path: str, glob: str = "*.html") -> DataFrame:
    """Raw page files landed as individual files, as (page_id, url, html, fetched_at).

    ``url`` is the file path, ``fetched_at`` its modification time and ``page_id`` a
    stable hash of the path. Files may be in different encodings (``decode_pages``).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    # a column of its own, so that the encoding is worked out once for each page
    files = files.withColumn("charset", charset_of(F.col("content")))
    return files.select(
        F.xxhash64("path").alias("page_id"),
        F.col("path").alias("url"),
        decode_body(F.col("content"), F.col("charset")).alias("html"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
    )


def read_crawled_pages(spark: SparkSession, path: str, index: DataFrame) -> DataFrame:
    """Page files with the url, status and fetch time that the crawl index has for them, as ``rate_pages`` rows.

    Each file is one page, whatever line breaks it holds. ``index`` has the columns of
    ``schemas.CRAWL_INDEX``; a file that it does not name is left out, and so is an empty file. It is broadcast
    while it is small, so that page bodies stay where they are read. A larger one is hashed, so that they need not be sorted.
    """
    tasks = max(spark.sparkContext.defaultParallelism, -(-index.count() // PAGE_FILES_PER_TASK))
    files = read_page_files(spark, path, glob="*").select(F.element_at(F.split("url", "/"), -1).alias("file_name"), "html").coalesce(tasks)
    pages = files.join(small_dimension(index.hint("shuffle_hash")), "file_name")
    return pages.select("page_id", F.lit(None).cast("bigint").alias("request_id"), "url", "status", "html", "fetched_at")


def without_copies(pages: DataFrame, most: int = MOST_REPEATED_PAGES) -> DataFrame | None:
    """Landed pages with one row per page_id, or None when more than ``most`` ids are repeated.

    Copies are told by the page_id alone. Only the ids are shuffled; the place of the
    copy to keep is broadcast for the repeated ones, so page bodies are read once and stay where they are.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    placed = pages.select("page_id", place.alias("place")).groupBy("page_id").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("kept"))
    repeated = placed.where("n > 1").select("page_id", "kept")
    if repeated.limit(most + 1).count() > most:
        return None
    marked = pages.withColumn("place", place).join(F.broadcast(repeated), "page_id", "left")
    return marked.where("kept IS NULL OR kept = place").select(*pages.columns)


class LandedTables:
    """The landed tables of one folder, each read lazily with its declared schema.

    Pages are parsed where they are read. ``page_partitions`` deals them over so many
    tasks first, for a landing area of a few small files; a large one needs none.
    It defaults to the session's ``spark.ratelens.page.partitions``.
    """

    def __init__(self, spark: SparkSession, folder: str, page_partitions: int | None = None):
        self.spark = spark
        self.folder = folder
        self.page_partitions = page_partitions or int(spark.conf.get(PAGE_PARTITIONS, "0"))

    def dealt(self, pages: DataFrame) -> DataFrame:
        return pages.repartition(self.page_partitions) if self.page_partitions else pages

    def _read(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.folder, name)

    @cached_property
    def rate_pages(self) -> DataFrame:
        return self._read("rate_pages")

    @cached_property
    def directory_pages(self) -> DataFrame:
        return self._read("directory_pages")

    @cached_property
    def directory_snapshots(self) -> DataFrame:
        return self._read("directory_snapshots")

    @cached_property
    def catalog(self) -> DataFrame:
        return self._read("quote_currencies")

    @cached_property
    def posting_days(self) -> DataFrame:
        return self._read("posting_days")

    @cached_property
    def stored_quotes(self) -> DataFrame:
        return self._read("stored_quotes")

    @cached_property
    def stored_baselines(self) -> DataFrame:
        return self._read("stored_baselines")

    @cached_property
    def fetch_requests(self) -> DataFrame:
        return self._read("fetch_requests")

    @cached_property
    def compare_requests(self) -> DataFrame:
        return self._read("compare_requests")
