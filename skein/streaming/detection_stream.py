"""Streaming post-processing of detector output.

Detections are de-duplicated by image file across batches (the first delivery
wins; a re-delivered file adds nothing) and each micro-batch appends its
confident plates and one record per image, batch by batch, so a restart
neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.context import work_dir
from skein.plans.plate_jobs import detected_plates, plate_records
from skein.streaming.common import idempotent_batch_writer, run_available, stream_table


def detection_stream_export(spark: SparkSession, root: str, out_dir: str | None = None,
                            source_dir: str | None = None, glob: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Confident plate detections of every streamed image, written once per file."""
    out = out_dir or work_dir(spark, "detection_stream_export")
    src = stream_table(spark, source_dir or root, "detections", glob, max_files_per_trigger)
    plate_writer = idempotent_batch_writer(f"{out}/plates")
    record_writer = idempotent_batch_writer(f"{out}/records", fmt="json")

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = detected_plates(batch)
        plate_writer(kept, batch_id)
        record_writer(plate_records(batch, kept), batch_id)

    query = (src.dropDuplicates(["file"]).writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_available(query)
    return spark.read.parquet(f"{out}/plates").drop("batch_id")
