"""Readers and writers for the original file formats of the inputs.

The jobs read Parquet tables; these functions turn the formats the data
originally comes in into the same tables (and write the exported formats),
always with explicit schemas so nothing is inferred.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.context import ship_package
from skein.sources.schemas import PLATE_ANNOTATIONS

#: Columns of a performance CSV file by their names in its header; the index column has no name.
SERIES_COLUMNS = {"": "index", "data": "data", "#1 GFlop/s": "rank1_gflops", "#500 GFlop/s": "rank500_gflops", "Sum GFlop/s": "sum_gflops"}
NUMBER = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)?$"


def _csv_fields(line: Column) -> Column:
    """The fields between commas outside double quotes, without the quotes around them."""
    pieces = F.transform(F.split(line, '"'), lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit("\0"))).otherwise(piece))
    return F.transform(F.split(F.array_join(pieces, '"'), "\\x00"), lambda field: F.regexp_replace(field, '(?s)^"(.*)"$', "$1"))


def parse_series_lines(lines: DataFrame) -> DataFrame:
    """Lines of performance CSV files (``line_no``, ``file``, ``line``) as rows, or the reason why they aren't.

    Each file names its columns, in any order, in its first line that isn't blank.  ``status`` is ``row``,
    ``no header`` for all lines of a file without a valid header, or ``malformed`` for a line with another
    number of fields or a measure that is no number.  Header lines and blank ones are left out.
    """
    measures = [c for c in SERIES_COLUMNS.values() if c.endswith("gflops")]
    given = lines.select("line_no", "file", F.regexp_replace("line", "\r$", "").alias("line")).where(~F.col("line").rlike(r"(?U)^\s*$"))
    given = given.withColumn("fields", _csv_fields(F.col("line")))
    heads = given.groupBy("file").agg(F.min("line_no").alias("first"), F.min_by("fields", "line_no").alias("header"))
    names = F.array(*[F.lit(n) for n in SERIES_COLUMNS])
    heads = heads.withColumn("known", F.sort_array("header") == F.sort_array(names))
    field = lambda name: F.nullif(F.get("fields", F.array_position("header", name).cast("int") - 1), F.lit(""))
    rows = given.join(heads, "file").where(~F.col("known") | (F.col("line_no") > F.col("first"))).select(
        "*", *[field(n).alias(c) for n, c in SERIES_COLUMNS.items()])
    good = F.size("fields") == len(SERIES_COLUMNS)
    for c in measures:
        good = good & F.coalesce(F.col(c).rlike(NUMBER), F.lit(True))
    return rows.select(
        F.col("line_no").alias("row_id"), F.regexp_replace("file", r"\.csv$", "").alias("list_name"), "data",
        *[F.col(c).try_cast("double").alias(c) for c in measures], "line",
        F.when(~F.col("known"), "no header").when(good, "row").otherwise("malformed").alias("status"))


def series_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the performance CSV files under ``path``, parsed by ``parse_series_lines``."""
    return parse_series_lines(text_lines(spark, path))


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their file name and an order key.

    ``line_no`` increases with the position in each file (and across files in
    listing order) without gathering the file into one task.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_at"), F.col("value").alias("line"))
    # one row per block of a file, numbered in listing order; positions ascend inside a block
    blocks = lines.select("_file", "_start").distinct().withColumn(
        "_block", F.row_number().over(Window.orderBy("_file", "_start")).cast("long"))
    return lines.join(blocks, ["_file", "_start"]).select(
        (F.col("_block") * (1 << 33) + F.col("_at")).alias("line_no"), "file", "line")


def landmark_tsv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of tab-separated landmark files with a line order key."""
    return text_lines(spark, path).select("line_no", "line")


def point_index_scan(spark: SparkSession, path: str) -> DataFrame:
    """TSV of file name and a list literal of wanted point indices, parsed as JSON."""
    schema = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("point_ids", T.StringType())])
    df = spark.read.schema(schema).option("header", True).option("sep", "\t").csv(path)
    return df.select(F.trim("file_name").alias("file_name"), "point_ids",
                     F.from_json(F.trim("point_ids"), "array<int>").alias("ids"))


def parse_annotation_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(broken files, records) of whole annotation files: ``path`` and ``content``, a JSON array of records.

    A file is broken when its content is not one complete JSON array of objects.  Keys may come in any
    order; unknown ones are ignored and missing ones null.
    """
    records = F.from_json("content", T.ArrayType(PLATE_ANNOTATIONS))
    # with brackets around it, a single array is one element, and anything before or behind it shows
    whole = F.json_array_length("content").isNotNull() & (F.json_array_length(F.concat(F.lit("["), "content", F.lit("]"))) == 1)
    read = files.select("path", "content", F.when(whole, records).alias("records"))
    return (read.where("records is null").select("path", "content"),
            read.select(F.explode("records").alias("record")).select("record.*"))


def annotation_json_scan(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The annotation files under ``path``, parsed by ``parse_annotation_files``."""
    return parse_annotation_files(spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))


def file_name_for(path: Column | str) -> Column:
    """The name under which ``image_file_sink`` stores a row: a digest of its path, which may hold any characters."""
    return F.sha2(path, 256)


def _store(folder: str) -> tuple[FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    return FileSystem.from_uri(re.sub("^file:/*|^/+", "file:///", folder))


def image_file_sink(images: DataFrame, folder: str) -> None:
    """Write the bytes in ``data`` of every row as one file, in subfolders of ``folder``, from the executors.

    Files are named by ``file_name_for(path)``.  A task that runs again writes the same files again.
    """
    def write(batches):
        store, top = _store(folder)
        for batch in batches:
            for name, data in zip(batch["name"].to_pylist(), batch["data"].to_pylist()):
                store.create_dir(f"{top}/{name[:2]}", recursive=True)
                with store.open_output_stream(f"{top}/{name[:2]}/{name}") as out:
                    out.write(data)
            yield batch.select([])

    ship_package(images.sparkSession)
    images.select(file_name_for("path").alias("name"), "data").mapInArrow(write, T.StructType()).write.format("noop").mode("overwrite").save()


def stored_image_scan(spark: SparkSession, folder: str) -> DataFrame:
    """(name, bytes, digest) of every file that ``image_file_sink`` wrote to ``folder``, empty ones too.

    Spark's own reader passes over empty files, so each task lists and loads some of the subfolders.
    """
    ship_package(spark)
    schema = pa.schema([("name", pa.string()), ("bytes", pa.int64()), ("digest", pa.string())])

    def read(batches):
        store, top = _store(folder)
        for batch in batches:
            for part in batch["id"].to_pylist():
                for file in store.get_file_info(FileSelector(f"{top}/{part:02x}", allow_not_found=True)):
                    digest, size = hashlib.sha256(), 0
                    with store.open_input_stream(file.path) as content:
                        while piece := content.read(1 << 20):
                            digest.update(piece)
                            size += len(piece)
                    yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (file.base_name, size, digest.hexdigest())], schema=schema)

    return spark.range(256).repartition(spark.sparkContext.defaultParallelism, "id").mapInArrow(read, "name string, bytes long, digest string")


def image_file_scan(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Encoded image files of a folder (path, modification time, length, content bytes).

    Decoding is left to the caller; the jobs take decoded pixel tables.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True).load(folder))


def submission_csv_sink(df: DataFrame, path: str) -> None:
    """Write a headed CSV (file name then point columns) to ``path``."""
    df.write.mode("overwrite").option("header", True).csv(path)


def prediction_store(df: DataFrame, path: str) -> DataFrame:
    """Save predictions (image names and points) as Parquet and return them read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
