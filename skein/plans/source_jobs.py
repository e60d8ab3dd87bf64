"""Jobs that read the original file formats: performance CSV files, plate annotation JSON, image folders.

Each sets aside what it can't read, whole files as well as single lines or records, and says where.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.context import work_dir
from skein.plans.plate_jobs import annotation_records, plates_of
from skein.sources import formats
from skein.sources.tables import load


def series_csv_scan(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Half-yearly performance CSV files as rows like those of ``perf_lists``.

    All parsed lines are written to ``lines`` under ``out_dir``, in a folder for each status: those of files
    without a valid header, malformed ones, and the rows that are returned.
    """
    out = out_dir or work_dir(spark, "series_csv_scan")
    parsed = formats.parse_series_lines(load(spark, root, "series_csv_lines"))
    parsed.write.mode("overwrite").partitionBy("status").parquet(f"{out}/lines")
    return spark.read.schema(parsed.schema).parquet(f"{out}/lines").where("status = 'row'").drop("line", "status")


def annotation_json_scan(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Plate annotation files, one JSON array each, as one row per valid labelled plate.

    Under ``out_dir``: ``quarantine_files`` (broken files), ``quarantine_records`` (without a file name, or
    several for one), ``quarantine_plates`` and ``plates``.
    """
    out = out_dir or work_dir(spark, "annotation_json_scan")
    broken, records = formats.parse_annotation_files(load(spark, root, "plate_json_files"))
    broken.write.mode("overwrite").parquet(f"{out}/quarantine_files")
    kept, conflicting = annotation_records(records.where("file is not null"))
    conflicting.unionByName(records.where("file is null")).write.mode("overwrite").parquet(f"{out}/quarantine_records")
    valid, invalid = plates_of(kept)
    invalid.write.mode("overwrite").parquet(f"{out}/quarantine_plates")
    valid.write.mode("overwrite").parquet(f"{out}/plates")
    return spark.read.parquet(f"{out}/plates")


def image_file_scan(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the photos as files, list and load the folder, and check every file against its photo.

    ``status`` is ``missing`` without a file, ``complete`` when the file is as long as the picture's
    height, width and channels ask for, else ``damaged``.
    """
    photos = load(spark, root, "photos")
    folder = f"{out_dir or work_dir(spark, 'image_file_scan')}/files"
    formats.image_file_sink(photos.where("data is not null"), folder)
    files = formats.stored_image_scan(spark, folder)
    pixels = F.col("height").cast("long") * F.col("width") * F.col("channels")
    status = F.when(F.col("bytes").isNull(), "missing").when(F.col("bytes") == pixels, "complete").otherwise("damaged")
    return (photos.select("path", "height", "width", "channels", formats.file_name_for("path").alias("name"))
            .join(files, "name", "left").select("path", "bytes", "digest", status.alias("status")))
