"""Face-landmark data preparation around a keypoint network.

``landmark_lines`` holds the raw tab-separated annotation file (a file name
then x, y of 971 points); ``photos`` holds decoded images; and
``landmark_predictions`` holds network output in the 128 x 128 crop frame.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.context import work_dir
from skein.functions import draws as D
from skein.operators.ordering import running_totals
from skein.sources.tables import load

N_POINTS = 971
CROP = 128
TRAIN_FRACTION = 0.8
FLIP_SEED = 11
AFFINE_SEED = 13
MAX_ANGLE = 10.0
SCALE_RANGE = (0.9, 1.1)
MAX_SHIFT = 12  # 10% of the 128-pixel crop
SAMPLE_SEED = 7
SAMPLE_SIZE = 16
BATCH_SIZE = 256
TIE = 1e-9                  # distances this close to the smallest tie with it
BATCH_SEED = 7
EXPORT_COUNT = 100
HEADER_PREFIX = "file_name\t"
POINT_STRUCT = "array<struct<x:double,y:double>>"


# ---------------------------------------------------------------------------
# Annotation lines
# ---------------------------------------------------------------------------

def _fields() -> F.Column:
    return F.split(F.regexp_replace(F.col("line"), r"[\r\t]+$", ""), "\t")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Adds ``header``, ``valid``, ``file_name`` and ``points`` (int x, y) to raw lines."""
    f = F.col("_f")
    header = F.col("line").startswith(HEADER_PREFIX)
    valid = (~header & (F.size(f) == 2 * N_POINTS + 1) & (F.get(f, 0) != "")
             & F.forall(F.slice(f, 2, 2 * N_POINTS), lambda v: v.rlike(r"^-?[0-9]+$")))
    points = F.transform(F.sequence(F.lit(0), F.lit(N_POINTS - 1)), lambda i: F.struct(
        F.get(f, 2 * i + 1).try_cast("int").alias("x"), F.get(f, 2 * i + 2).try_cast("int").alias("y")))
    out = lines.withColumn("_f", _fields())
    return out.select("line_no", "line", header.alias("header"), valid.alias("valid"),
                      F.when(valid, F.get(f, 0)).alias("file_name"),
                      F.when(valid, points).alias("points"))


def annotations(spark: SparkSession, root: str) -> DataFrame:
    """One row per file_name from its first valid line: file_name, line_no, points."""
    parsed = parse_lines(load(spark, root, "landmark_lines")).where("valid")
    return (parsed.groupBy("file_name")
            .agg(F.min_by(F.struct("line_no", "points"), "line_no").alias("r"))
            .select("file_name", "r.line_no", "r.points"))


def landmark_annotation_scan(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse the landmark TSV lines; quarantine bad ones; write one row per image file."""
    out = out_dir or work_dir(spark, "landmark_annotation_scan")
    parsed = parse_lines(load(spark, root, "landmark_lines"))
    parsed.where(~F.col("header") & ~F.col("valid")).select("line_no", "line") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    annotations(spark, root).write.mode("overwrite").parquet(f"{out}/annotations")
    return spark.read.parquet(f"{out}/annotations")


# ---------------------------------------------------------------------------
# Photos
# ---------------------------------------------------------------------------

def _last_segment(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def good_photos(spark: SparkSession, root: str) -> DataFrame:
    """Photos whose pixel buffer is present and exactly height*width*channels bytes."""
    p = load(spark, root, "photos")
    ok = (F.col("data").isNotNull()
          & (F.octet_length("data") == F.col("height") * F.col("width") * F.col("channels")))
    return p.where(ok).select("path", _last_segment(F.col("path")).alias("file_name"),
                              "height", "width", "channels", "color")


def photo_per_name(spark: SparkSession, root: str) -> DataFrame:
    """One usable photo per file name (the smallest path if several)."""
    return (good_photos(spark, root).groupBy("file_name")
            .agg(F.min_by(F.struct("path", "height", "width"), "path").alias("p"))
            .select("file_name", "p.path", "p.height", "p.width"))


def existing_files(spark: SparkSession, root: str) -> DataFrame:
    """Usable photos named by a valid annotation line."""
    names = annotations(spark, root).select("file_name")
    return good_photos(spark, root).join(names, "file_name", "left_semi").select("path", "file_name")


def photo_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate decoded images; quarantine broken ones; write the clean table with pixels."""
    out = out_dir or work_dir(spark, "photo_ingest")
    p = load(spark, root, "photos")
    ok = (F.col("data").isNotNull() & (F.col("channels") == 3) & (F.col("height") > 0)
          & (F.col("width") > 0)
          & (F.octet_length("data") == F.col("height") * F.col("width") * F.col("channels")))
    ok = F.coalesce(ok, F.lit(False))
    p.where(~ok).drop("data").write.mode("overwrite").parquet(f"{out}/quarantine")
    segs = F.split(F.col("path"), "/")
    clean = p.where(ok).select(
        "path",
        F.concat_ws("/", F.element_at(segs, -3), F.element_at(segs, -2)).alias("folder"),
        F.element_at(segs, -1).alias("file_name"),
        "height", "width", "color", F.octet_length("data").cast("long").alias("bytes"), "data")
    clean.write.mode("overwrite").parquet(f"{out}/photos")
    return spark.read.parquet(f"{out}/photos").drop("data")


# ---------------------------------------------------------------------------
# Samples
# ---------------------------------------------------------------------------

def line_positions(spark: SparkSession, root: str) -> DataFrame:
    """1-based position of every non-header line by line_no, and the split cut."""
    lines = load(spark, root, "landmark_lines").where(~F.col("line").startswith(HEADER_PREFIX))
    ranked = running_totals(lines.select("line_no"), [], ["line_no"])
    total = lines.count()
    cut = math.floor(TRAIN_FRACTION * total)
    return ranked.select("line_no", (F.col("_pos") + 1).alias("i"),
                         F.when(F.col("_pos") + 1 < cut, "train").otherwise("val").alias("split"))


def scale_and_crop(points: F.Column, f: F.Column, mx: F.Column, my: F.Column) -> F.Column:
    return F.transform(points, lambda p: F.struct(
        (p["x"].cast("double") * f - mx).alias("x"), (p["y"].cast("double") * f - my).alias("y")))


def scale_min_side(df: DataFrame, size: int = CROP) -> DataFrame:
    """Adds ``scale_coef`` = size / min(height, width) and the new sides, rounded half to even."""
    f = F.lit(float(size)) / F.least("height", "width").cast("double")
    return (df.withColumn("scale_coef", f)
            .withColumn("new_h", F.bround(F.col("height") * F.col("scale_coef"), 0))
            .withColumn("new_w", F.bround(F.col("width") * F.col("scale_coef"), 0)))


def center_crop(df: DataFrame, size: int = CROP) -> DataFrame:
    """Adds the centre-crop margins ``floor((new side - size) / 2)``."""
    return (df.withColumn("margin_x", F.floor((F.col("new_w") - size) / 2).cast("int"))
            .withColumn("margin_y", F.floor((F.col("new_h") - size) / 2).cast("int")))


def samples(spark: SparkSession, root: str) -> DataFrame:
    """Split, scale the shorter side to 128, centre-crop and move the points."""
    ann = annotations(spark, root)
    pos = line_positions(spark, root)
    photos = photo_per_name(spark, root)
    s = center_crop(scale_min_side(ann.join(pos, "line_no").join(photos, "file_name")))
    return s.select("file_name", "line_no", "split", "scale_coef", "margin_x", "margin_y",
                    scale_and_crop(F.col("points"), F.col("scale_coef"), F.col("margin_x"),
                                   F.col("margin_y")).alias("points"))


def landmark_sample_prep(spark: SparkSession, root: str) -> DataFrame:
    """Training samples: split, scale coefficient, crop margins and moved points."""
    return samples(spark, root).drop("line_no")


def flip_points(points: F.Column, flipped: F.Column, width: int = CROP) -> F.Column:
    """Mirror x to ``width - x`` where ``flipped``; points keep their numbering."""
    return F.when(flipped, F.transform(points, lambda p: F.struct(
        (F.lit(float(width)) - p["x"]).alias("x"), p["y"].alias("y")))).otherwise(points)


def hflip_points(spark: SparkSession, root: str) -> DataFrame:
    """Mirror each sample with probability 0.5, drawn per file name from seed 11."""
    s = samples(spark, root)
    flipped = D.uniform(F.col("file_name"), FLIP_SEED) < 0.5
    return s.select("file_name", flipped.alias("flipped"),
                    flip_points(F.col("points"), flipped).alias("points"))


def affine(points: F.Column, angle: F.Column, scale: F.Column, tx: F.Column, ty: F.Column,
           cx: float = CROP / 2, cy: float = CROP / 2) -> F.Column:
    """Rotate by ``angle`` degrees (counter-clockwise on screen) and scale about (cx, cy), then shift."""
    rad = F.radians(angle)
    a = scale * F.cos(rad)
    b = scale * F.sin(rad)
    return F.transform(points, lambda p: F.struct(
        (a * p["x"] + b * p["y"] + (1 - a) * cx - b * cy + tx).alias("x"),
        (-b * p["x"] + a * p["y"] + b * cx + (1 - a) * cy + ty).alias("y")))


def affine_points(spark: SparkSession, root: str) -> DataFrame:
    """Random rotation (+-10 deg), scale (0.9-1.1) and shift (+-12 px) per sample, seed 13."""
    s = samples(spark, root)
    key = F.col("file_name")
    s = s.select("file_name", "points",
                 D.uniform_range(key, AFFINE_SEED, -MAX_ANGLE, MAX_ANGLE, 0).alias("angle"),
                 D.uniform_range(key, AFFINE_SEED, *SCALE_RANGE, 1).alias("scale"),
                 D.uniform_int(key, AFFINE_SEED, -MAX_SHIFT, MAX_SHIFT, 2).alias("tx"),
                 D.uniform_int(key, AFFINE_SEED, -MAX_SHIFT, MAX_SHIFT, 3).alias("ty"))
    return s.select("file_name", "angle", "scale", "tx", "ty",
                    affine(F.col("points"), F.col("angle"), F.col("scale"),
                           F.col("tx"), F.col("ty")).alias("points"))


def shuffle_batches(spark: SparkSession, root: str) -> DataFrame:
    """Training samples in seeded random batches of 256 (short batch dropped); validation in line order."""
    s = samples(spark, root).select("file_name", "line_no", "split")
    train = s.where(F.col("split") == "train").withColumn("_k", D.order_key("file_name", BATCH_SEED))
    n_train = train.count()
    full = (n_train // BATCH_SIZE) * BATCH_SIZE
    t = running_totals(train, [], ["_k", "file_name"]).where(F.col("_pos") < full)
    v = running_totals(s.where(F.col("split") == "val"), [], ["line_no"])
    out = t.select("file_name", "split", "_pos").unionByName(v.select("file_name", "split", "_pos"))
    return out.select("file_name", "split", F.floor(F.col("_pos") / BATCH_SIZE).cast("long").alias("batch"),
                      (F.col("_pos") % BATCH_SIZE).cast("int").alias("pos_in_batch"))


def sample_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exactly 16 annotated files drawn without replacement with seed 7."""
    ann = annotations(spark, root).select("file_name", "line_no")
    available = ann.count()
    if available < SAMPLE_SIZE:
        raise ValueError(f"cannot draw {SAMPLE_SIZE} files from {available}")
    return ann.orderBy(D.order_key("file_name", SAMPLE_SEED), "file_name").limit(SAMPLE_SIZE)


def subset_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The first 100 annotated files by line: a TSV with header, and their photos alongside."""
    out = out_dir or work_dir(spark, "subset_export")
    first = annotations(spark, root).select("file_name", "line_no").orderBy("line_no").limit(EXPORT_COUNT)
    photos = photo_per_name(spark, root).select("file_name", F.col("path").alias("photo_path"))
    chosen = first.join(photos, "file_name", "left").select("file_name", "line_no", "photo_path")
    chosen.write.mode("overwrite").parquet(f"{out}/index")
    chosen = spark.read.parquet(f"{out}/index")
    header = HEADER_PREFIX + "\t".join(f"Point_M{i}_{c}" for i in range(N_POINTS) for c in ("X", "Y"))
    lines = (load(spark, root, "landmark_lines").join(chosen.select("line_no"), "line_no", "left_semi")
             .select("line_no", F.regexp_replace("line", r"[\r\t]+$", "").alias("value")))
    body = spark.createDataFrame([(-1, header)], "line_no long, value string").unionByName(lines)
    body.repartition(1).sortWithinPartitions("line_no").select("value") \
        .write.mode("overwrite").text(f"{out}/subset_tsv")
    pics = load(spark, root, "photos").join(
        chosen.where(F.col("photo_path").isNotNull()).select(F.col("photo_path").alias("path")), "path", "left_semi")
    pics.write.mode("overwrite").parquet(f"{out}/photos")
    return chosen


# ---------------------------------------------------------------------------
# Predictions
# ---------------------------------------------------------------------------

def landmark_val_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per (run, epoch): exact squared and absolute coordinate error against the crop-frame truth."""
    pred = load(spark, root, "landmark_predictions").where(F.col("split") == "val")
    truth = annotations(spark, root).select("file_name", F.col("points").alias("truth"))
    j = pred.join(truth, "file_name")
    f, mx, my = F.col("scale_coef"), F.col("margin_x"), F.col("margin_y")
    flat = F.flatten(F.transform("truth", lambda p: F.array(p["x"] * f - mx, p["y"] * f - my)))
    return regression_loss(j.withColumn("flat_truth", flat), "points", "flat_truth", ["run_name", "epoch"])


def best_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the epoch with the lowest validation mse (earliest on ties)."""
    loss = landmark_val_loss(spark, root)
    return (loss.groupBy("run_name").agg(F.min_by(F.struct("epoch", "mse"), F.struct(F.isnull("mse"), "mse", "epoch")).alias("b"))
            .select("run_name", "b.epoch", "b.mse"))


def prediction_blend(spark: SparkSession, root: str) -> DataFrame:
    """Per test image, the coordinate-wise mean of every model's prediction (NaN left out)."""
    pred = load(spark, root, "landmark_predictions").where(F.col("split") == "test")
    runs = pred.groupBy("file_name").agg(F.count(F.lit(1)).cast("int").alias("runs"))
    coords = pred.select("file_name", F.posexplode("points").alias("p", "v")).select(
        "file_name", "p", F.when(~F.isnan("v"), F.col("v").cast("double")).alias("v"))
    means = coords.groupBy("file_name", "p").agg(F.avg("v").alias("v"))
    arr = means.groupBy("file_name").agg(F.array_sort(F.collect_list(F.struct("p", "v"))).alias("a"))
    return runs.join(arr, "file_name").select(
        "file_name", "runs", F.transform("a", lambda s: s["v"]).alias("points"))


# ---------------------------------------------------------------------------
# Submission export
# ---------------------------------------------------------------------------

REQUESTED_POINTS = 30


def restore_points(points: F.Column, f: F.Column, mx: F.Column, my: F.Column) -> F.Column:
    """Crop-frame flat (x, y) coordinates back to the original image: ``(p + margin) / f``."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(points) / 2).cast("int") - 1),
                       lambda i: F.struct(((F.get(points, 2 * i) + mx) / f).alias("x"),
                                          ((F.get(points, 2 * i + 1) + my) / f).alias("y")))


def landmark_gather(points: DataFrame, wanted: DataFrame) -> DataFrame:
    """Requested points per file: ``wanted(file_name, ids)`` joined to ``points(file_name, pts)``.

    Points are picked in the requested order; an index beyond the list gives null.
    """
    return wanted.join(points, "file_name").select(
        "file_name", F.transform("ids", lambda i: F.get(F.col("pts"), i)).alias("sel"))


def regression_loss(df: DataFrame, pred: str, target: str, by: list[str]) -> DataFrame:
    """Per group: exact mean squared and absolute error over scalars or coordinate arrays.

    Array columns are compared element by element; NaN predictions are left out,
    and a group without any other has null losses.
    """
    diffs = F.filter(F.zip_with(F.col(pred), F.col(target), lambda a, b: F.struct(
        a.cast("double").alias("p"), (a.cast("double") - b.cast("double")).alias("d"))), lambda s: ~F.isnan(s["p"]))
    per_row = df.select(*by, F.aggregate(diffs, F.lit(0.0), lambda acc, s: acc + s["d"] * s["d"]).alias("sq"),
                        F.aggregate(diffs, F.lit(0.0), lambda acc, s: acc + F.abs(s["d"])).alias("ab"),
                        F.size(diffs).alias("cnt"))
    return (per_row.groupBy(*by)
            .agg(F.count(F.lit(1)).cast("long").alias("rows"), F.sum("sq").alias("sq"),
                 F.sum("ab").alias("ab"), F.sum("cnt").alias("cnt"))
            .select(*by, "rows", F.try_divide("sq", "cnt").alias("mse"), F.try_divide("ab", "cnt").alias("mae")))


def landmark_submission(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Requested points of the blended test predictions, in image pixels, as a 61-column table.

    Predictions of every run are averaged per file (NaN left out), restored
    from the crop frame with the file's scale and margins, and the 30
    requested point indices are gathered in order and truncated toward zero.
    Requests for files without a prediction are skipped; an index outside the
    971 points gives nulls.  The table is also written as a headed CSV.
    """
    out = out_dir or work_dir(spark, "landmark_submission")
    blend = prediction_blend(spark, root)
    frames = (load(spark, root, "landmark_predictions").where(F.col("split") == "test")
              .groupBy("file_name").agg(F.min_by(F.struct("scale_coef", "margin_x", "margin_y"), "pred_id")
                                        .alias("fr")))
    restored = blend.join(frames, "file_name").select(
        "file_name", restore_points(F.col("points"), F.col("fr.scale_coef"), F.col("fr.margin_x"),
                                    F.col("fr.margin_y")).alias("pts"))
    req = (load(spark, root, "point_requests")
           .select("file_name", F.from_json(F.trim("point_ids"), "array<int>").alias("ids"))
           .dropDuplicates(["file_name", "ids"]))
    picked = landmark_gather(restored, req)
    cols = [F.col("file_name")]
    for j in range(REQUESTED_POINTS):
        p = F.get(F.col("sel"), j)
        cols += [p["x"].cast("int").alias(f"Point_M{j}_X"), p["y"].cast("int").alias(f"Point_M{j}_Y")]
    table = picked.select(*cols)
    table.write.mode("overwrite").option("header", True).csv(f"{out}/submission")
    return table


# ---------------------------------------------------------------------------
# Mirrored faces
# ---------------------------------------------------------------------------

def mirror_point_map(spark: SparkSession, root: str) -> DataFrame:
    """Left-right counterpart of every face point, from the mean face of all annotated ones.

    Faces are stretched to one frame, so neither their place nor their size matters.  The means are a
    table of 971 rows whatever the number of faces, and are compared in a single one.
    """
    extent = lambda axis: F.transform("points", lambda p: p[axis].cast("double"))
    faces = annotations(spark, root).select(
        "points", *[f(extent(axis)).alias(f"{name}_{axis}") for axis in "xy" for name, f in (("low", F.array_min), ("high", F.array_max))])
    part = lambda axis: (F.col(f"point.{axis}") - F.col(f"low_{axis}")) / (F.col(f"high_{axis}") - F.col(f"low_{axis}"))
    means = (faces.where("high_x > low_x and high_y > low_y").select("*", F.posexplode("points").alias("at", "point"))
             .groupBy("at").agg(F.avg(part("x")).alias("u"), F.avg(part("y")).alias("v")))
    face = means.agg(F.sort_array(F.collect_list(F.struct("at", "u", "v"))).alias("face"))

    pairs = face.select("face", F.explode("face").alias("own")).select("own", F.explode("face").alias("other")).select(
        "own", F.col("own.at").alias("at"), F.col("other.at").alias("partner"),
        F.sqrt(F.pow(1 - F.col("own.u") - F.col("other.u"), 2) + F.pow(F.col("own.v") - F.col("other.v"), 2)).alias("away"))
    nearest = pairs.groupBy("at").agg(F.min("away").alias("least"))
    partners = pairs.join(nearest, "at").where(F.col("away") <= F.col("least") + TIE).groupBy("at", "own").agg(F.min("partner").alias("partner"))
    back = partners.select(F.col("at").alias("partner"), F.col("partner").alias("back"))
    return partners.join(back, "partner").select(F.col("at").alias("point"), F.col("own.u").alias("mean_u"), F.col("own.v").alias("mean_v"),
                                                 "partner", (F.col("back") == F.col("at")).alias("mutual"))


def renumber_mirrored(points: Column, partners: list[int]) -> Column:
    """Points of a mirrored face in the order of the original: each place is taken by its counterpart."""
    return F.array(*[F.get(points, F.lit(p)) for p in partners])
