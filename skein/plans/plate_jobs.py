"""Licence-plate data preparation and post-processing.

Training side: ``plate_annotations`` (one nested record per image) becomes one
row per valid plate, then recogniser samples, corner geometry, label codes and
detection masks.  Inference side: raw detector output in ``detections`` and
recogniser logits in ``plate_logits`` become per-image plate texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.context import work_dir
from skein.functions import geometry as G
from skein.functions import text as X
from skein.sources.tables import load

PASS_SCORE = 0.95
MARGIN = 0.02
FALLBACK_SCORE = 0.85
PLATE_LABEL = 1
PLATE_NAME = "plate"


# ---------------------------------------------------------------------------
# Annotations
# ---------------------------------------------------------------------------

def _valid_plate() -> F.Column:
    box, text = F.col("box"), F.col("text")
    corners_ok = F.forall(box, lambda p: p.isNotNull() & (F.size(p) == 2)
                          & F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull())
    return (box.isNotNull() & (F.size(box) == 4) & corners_ok
            & text.isNotNull() & ~text.rlike(r"(?U)^\s*$"))


def annotation_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept records, quarantined files): exact repeats count once, conflicting files are set aside."""
    distinct = raw.dropDuplicates(["file", "nums"])
    per_file = distinct.groupBy("file").agg(F.count(F.lit(1)).alias("_records"))
    conflicting = per_file.where(F.col("_records") > 1).select("file")
    kept = distinct.join(conflicting, "file", "left_anti")
    return kept, distinct.join(conflicting, "file", "left_semi")


def plates_of(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid plates, invalid plates) with their 0-based position in ``nums``."""
    exploded = records.select("file", F.posexplode("nums").alias("plate_idx", "plate")).select(
        "file", F.col("plate_idx").cast("int"), F.col("plate.box").alias("box"),
        F.col("plate.text").alias("text"))
    ok = F.coalesce(_valid_plate(), F.lit(False))
    return exploded.where(ok), exploded.where(~ok)


def plates(spark: SparkSession, root: str) -> DataFrame:
    kept, _ = annotation_records(load(spark, root, "plate_annotations"))
    valid, _ = plates_of(kept)
    return valid


def annotation_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per valid labelled plate; repeats dropped, bad plates and conflicting files quarantined."""
    out = out_dir or work_dir(spark, "annotation_ingest")
    kept, conflicting = annotation_records(load(spark, root, "plate_annotations"))
    valid, invalid = plates_of(kept)
    conflicting.write.mode("overwrite").parquet(f"{out}/quarantine_files")
    invalid.write.mode("overwrite").parquet(f"{out}/quarantine_plates")
    valid.write.mode("overwrite").parquet(f"{out}/plates")
    return spark.read.parquet(f"{out}/plates")


def ocr_sample_expand(spark: SparkSession, root: str) -> DataFrame:
    """Two recogniser samples per plate: the clipped quadrilateral and its bounding box."""
    p = plates(spark, root).withColumn("clipped", G.clip_negative(F.col("box")))
    p = p.withColumn("b", G.bounds(F.col("clipped")))
    b = F.col("b")
    samples = F.array(
        F.struct(F.lit(False).alias("boxed"), F.col("clipped").alias("corners")),
        F.struct(F.lit(True).alias("boxed"),
                 G.box_corners(b["x_min"], b["y_min"], b["x_max"], b["y_max"]).alias("corners")))
    return p.select("file", "plate_idx", "text", "b", F.inline(samples)).select(
        "file", "plate_idx", "boxed", "corners", F.col("b.x_min"), F.col("b.y_min"),
        F.col("b.x_max"), F.col("b.y_max"), "text")


def plate_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Ordered corners [tl, tr, br, bl] and the rectified crop size of each plate."""
    p = plates(spark, root).withColumn("corners", G.order_corners(F.col("box")))
    return p.select("file", "plate_idx", "corners", G.rectified_size(F.col("corners")).alias("s")).select(
        "file", "plate_idx", "corners", "s.rect_width", "s.rect_height")


def ocr_label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Class labels per character, unknown count and plate-format flag."""
    p = plates(spark, root).withColumn("label", X.label_encode(F.col("text")))
    return p.select(
        "file", "plate_idx", "text", "label",
        F.size("label").cast("int").alias("label_len"),
        F.size(F.filter("label", lambda v: v == 0)).cast("int").alias("unknown"),
        X.matches_plate_format(F.col("text")).alias("format_ok"))


def detection_targets(spark: SparkSession, root: str) -> DataFrame:
    """Box, label 1 and the filled polygon as pixel runs per row, for each plate.

    Rows span the plate's vertical extent (never above 0); each row's runs come
    from the even-odd rule evaluated with expressions, so a plate costs one
    generated row per image row it covers.
    """
    p = plates(spark, root).withColumn("b", G.bounds(F.col("box")))
    seen = p.where(F.col("b.y_max") > F.greatest(F.col("b.y_min"), F.lit(0)))      # else a sequence would count down
    rows = seen.select("file", "plate_idx", "box", "b",
                    F.explode(F.sequence(F.greatest(F.col("b.y_min"), F.lit(0)),
                                         F.col("b.y_max") - 1)).alias("y"))
    runs = rows.withColumn("runs", G.row_runs(F.col("box"), F.col("y")))
    return runs.where(F.size("runs") > 0).select(
        "file", "plate_idx", F.col("y").cast("int"), "runs",
        F.col("b.x_min").alias("x_min"), F.col("b.y_min").alias("y_min"),
        F.col("b.x_max").alias("x_max"), F.col("b.y_max").alias("y_max"),
        F.lit(PLATE_LABEL).alias("label"))


# ---------------------------------------------------------------------------
# Detector output
# ---------------------------------------------------------------------------

def detection_rows(det: DataFrame) -> DataFrame:
    """One row per detection position d with its score as a double."""
    return det.select("file", "boxes", "labels", "quads",
                      F.posexplode("scores").alias("det_idx", "score")).withColumns({
                          "det_idx": F.col("det_idx").cast("int"),
                          "score": F.col("score").cast("double")})


def label_name_lookup(dets: DataFrame, names: DataFrame, label_col: str = "label") -> DataFrame:
    """Attach ``label_name`` from a class-name table ``(label, label_name)``.

    Spark broadcasts the class list when it is as small as such lists are.
    """
    return dets.join(names, dets[label_col] == names["label"], "left").drop(names["label"])


def score_filter(rows: DataFrame, threshold: float = PASS_SCORE) -> DataFrame:
    """Detection rows whose score (as a double) is strictly above ``threshold``."""
    return rows.where(F.col("score").cast("double") > F.lit(float(threshold)))


def detected_plates(det: DataFrame) -> DataFrame:
    """Detections scoring strictly above 0.95 with class name, integer box and corners."""
    d = score_filter(detection_rows(det))
    bbox = F.transform(F.get(F.col("boxes"), F.col("det_idx")), lambda v: v.try_cast("int"))
    d = d.withColumn("bbox", bbox)
    corners = F.coalesce(F.get(F.col("quads"), F.col("det_idx")),
                         G.box_corners(F.get(F.col("bbox"), 0), F.get(F.col("bbox"), 1),
                                       F.get(F.col("bbox"), 2), F.get(F.col("bbox"), 3)))
    label = F.when(F.get(F.col("labels"), F.col("det_idx")) == PLATE_LABEL, F.lit(PLATE_NAME))
    return d.select("file", "det_idx", "score", label.alias("label_name"), "bbox",
                    corners.alias("corners"))


def plate_records(det: DataFrame, kept: DataFrame) -> DataFrame:
    """One record per image: file and its kept plates (empty list when none)."""
    per_file = kept.groupBy("file").agg(F.array_sort(F.collect_list(
        F.struct("det_idx", "score", "label_name", "bbox", "corners"))).alias("plates"))
    return (det.select("file").distinct().join(per_file, "file", "left")
            .select("file", F.coalesce("plates", F.array().cast(per_file.schema["plates"].dataType))
                    .alias("plates")))


def plate_detection_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Confident plate detections; also writes one JSON record per image."""
    out = out_dir or work_dir(spark, "plate_detection_export")
    det = load(spark, root, "detections")
    kept = detected_plates(det)
    plate_records(det, kept).write.mode("overwrite").json(f"{out}/records")
    return kept


def adaptive_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Pass above 0.95 plus near misses above 0.93; images with no pass fall back to 0.85."""
    det = load(spark, root, "detections").withColumn(
        "_any", F.exists("scores", lambda s: s.cast("double") > PASS_SCORE))
    rows = det.select("file", "_any", F.posexplode("scores").alias("det_idx", "score")).withColumns({
        "det_idx": F.col("det_idx").cast("int"), "score": F.col("score").cast("double")})
    s = F.col("score")
    rule = (F.when(F.col("_any") & (s > PASS_SCORE), "pass")
            .when(F.col("_any") & (s > PASS_SCORE - MARGIN) & (s <= PASS_SCORE), "margin")
            .when(~F.col("_any") & (s > FALLBACK_SCORE), "fallback"))
    return rows.withColumn("rule", rule).where(F.col("rule").isNotNull()).select(
        "file", "det_idx", "score", "rule")


def _stem(path: F.Column) -> F.Column:
    last = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(last, r"\.[^.]*$", "")


def file_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each detected image's photo path (trimmed to start at 'test/'), matched by file stem."""
    files = load(spark, root, "detections").select("file").distinct()
    photos = load(spark, root, "photos").select("path").where(F.col("path").contains("test/"))
    trimmed = photos.select(F.substring(F.col("path"), F.locate("test/", F.col("path")),
                                        F.length("path")).alias("trimmed"))
    by_stem = trimmed.groupBy(_stem(F.col("trimmed")).alias("stem")).agg(F.min("trimmed").alias("photo_path"))
    return (files.withColumn("stem", _stem(F.col("file")))
            .join(by_stem, "stem", "left").select("file", "photo_path"))


def two_view_logit_sum(logits: DataFrame) -> DataFrame:
    """Per (file, det_idx): the 'box' and 'warp' logits added element by element.

    Each view counts once, from its row with the smallest logit_id; a plate
    with a single view keeps that view alone.
    """
    w = Window.partitionBy("file", "det_idx", "view").orderBy("logit_id")
    first = (logits.withColumn("_r", F.row_number().over(w)).where("_r = 1")
             .select("file", "det_idx", "view", X.as_double_logits(F.col("logits")).alias("l")))
    views = first.groupBy("file", "det_idx").agg(
        F.max(F.when(F.col("view") == "box", F.col("l"))).alias("box"),
        F.max(F.when(F.col("view") == "warp", F.col("l"))).alias("warp"))
    total = (F.when(F.col("box").isNull(), F.col("warp"))
             .when(F.col("warp").isNull(), F.col("box"))
             .otherwise(X.add_logits(F.col("box"), F.col("warp"))))
    return views.select("file", "det_idx", total.alias("logits"))


def decoded_plates(spark: SparkSession, root: str) -> DataFrame:
    """Per (file, det_idx): the two views' logits summed (one view alone if missing), decoded."""
    summed = two_view_logit_sum(load(spark, root, "plate_logits"))
    return summed.select("file", "det_idx", X.ctc_greedy_decode(F.col("logits")).alias("text"))


def plate_text_recognition(spark: SparkSession, root: str) -> DataFrame:
    """Per detections file: its decoded plates left to right (by box x_min), space-joined."""
    det = load(spark, root, "detections").select("file", "boxes")
    texts = decoded_plates(spark, root)
    placed = texts.join(det, "file").select(
        "file", "det_idx", "text",
        F.coalesce(F.get(F.get(F.col("boxes"), F.col("det_idx")), 0).cast("double"),
                   F.lit(float("inf"))).alias("x_min"))
    per_file = placed.groupBy("file").agg(
        F.count(F.lit(1)).cast("int").alias("plates"),
        F.array_sort(F.collect_list(F.struct("x_min", "det_idx", "text"))).alias("ordered"))
    return (det.select("file").distinct().join(per_file, "file", "left")
            .select("file", F.coalesce("plates", F.lit(0)).alias("plates"),
                    F.coalesce(F.array_join(F.transform("ordered", lambda p: p["text"]), " "),
                               F.lit("")).alias("plates_text")))


def ctc_greedy_decode(spark: SparkSession, root: str) -> DataFrame:
    """Each recogniser output decoded on its own."""
    return load(spark, root, "plate_logits").select(
        "logit_id", "file", "det_idx", "view", X.ctc_greedy_decode(F.col("logits")).alias("text"))


def format_violations(spark: SparkSession, root: str) -> DataFrame:
    """Two-view decoded plates whose text breaks the plate format."""
    t = decoded_plates(spark, root)
    return t.where(~X.matches_plate_format(F.col("text"))).select(
        "file", "det_idx", "text", F.char_length("text").cast("int").alias("length"))
