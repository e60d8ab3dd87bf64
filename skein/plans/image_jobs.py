"""Image-table jobs: network inputs for faces, augmentation, plate crops and batch scoring.

Geometry and random draws are column expressions (shared with the landmark
and plate jobs, so pixels and points move together); only the pixel work
runs in Python, image by image on Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.context import ship_package, spread, work_dir
from skein.functions import draws as D
from skein.functions import geometry as G
from skein.plans import landmark_jobs as LM
from skein.plans import plate_jobs as PJ
from skein.plans import regression_jobs as RJ
from skein.sources.tables import load

CROP = LM.CROP
GREY = 128
PLATE_SIZE = (320, 64)
SCORE_BATCH = 256
PIXEL_ROWS = 64                 # images whose pixels a task holds at a time

PREPARED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("scale_coef", T.DoubleType()),
    T.StructField("margin_x", T.IntegerType()),
    T.StructField("margin_y", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
])


def _face_photos(spark: SparkSession, root: str) -> DataFrame:
    p = load(spark, root, "photos")
    ok = (F.col("data").isNotNull() & (F.col("channels") == 3)
          & (F.octet_length("data") == F.col("height") * F.col("width") * F.col("channels")))
    return p.where(ok & F.col("path").contains("/faces/"))


def _in_crop_frame(photos: DataFrame, size: int) -> DataFrame:
    """Photos with their scale and the margins of the centre crop."""
    geo = photos.select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"), "path", "height", "width",
        "channels", "color", "data")
    return LM.center_crop(LM.scale_min_side(geo, size), size).withColumns(
        {"new_h": F.col("new_h").cast("int"), "new_w": F.col("new_w").cast("int")})


def _crop(r, size: int) -> np.ndarray:
    """The C x H x W float32 pixels of one photo of ``_in_crop_frame``."""
    from skein.operators import images as IM
    img = IM.decode(r.data, r.height, r.width, r.channels, r.color == "BGR")
    big = np.clip(IM.resize(img, r.new_h, r.new_w), 0.0, 255.0)
    return IM.normalise_chw(big[r.margin_y:r.margin_y + size, r.margin_x:r.margin_x + size])


def image_by_image(photos: DataFrame, make, schema: T.StructType) -> DataFrame:
    """``make(row)``, a tuple with pixels, for every photo, ``PIXEL_ROWS`` at a time.

    The pixels made from one batch of rows can take many times its size.
    """
    names = schema.fieldNames()

    def run(batches):
        for pdf in batches:
            for low in range(0, len(pdf), PIXEL_ROWS):
                yield pd.DataFrame([make(r) for r in pdf.iloc[low:low + PIXEL_ROWS].itertuples(index=False)], columns=names)

    return spread(photos).mapInPandas(run, schema)


def prepare_images(photos: DataFrame, size: int = CROP) -> DataFrame:
    """RGB order, area resize of the shorter side to ``size``, centre crop, C x H x W floats.

    ``pixels`` holds float32 values ``(v/255 - 0.5)/0.5`` in channel-first order.
    """
    ship_package(photos.sparkSession)
    return image_by_image(_in_crop_frame(photos, size), lambda r: (
        r.file_name, r.path, r.scale_coef, r.margin_x, r.margin_y, 3, size, _crop(r, size).tobytes()), PREPARED)


def image_prepare(spark: SparkSession, root: str) -> DataFrame:
    """128 x 128 channel-first normalised network inputs for every valid face photo."""
    return prepare_images(_face_photos(spark, root))


AUGMENTED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("flipped", T.BooleanType()),
    T.StructField("angle", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("tx", T.IntegerType()),
    T.StructField("ty", T.IntegerType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
])


def image_augment(spark: SparkSession, root: str) -> DataFrame:
    """Flip and affine draws of the landmark samples applied to the prepared pixels.

    The draws are the same expressions (same seeds, keyed by file name) as the
    point augmentations, so pixels and points stay aligned; uncovered pixels
    take grey 128.
    """
    ship_package(spark)
    key = F.col("file_name")
    drawn = _in_crop_frame(_face_photos(spark, root), CROP).withColumns({
        "flipped": D.uniform(key, LM.FLIP_SEED) < 0.5,
        "angle": D.uniform_range(key, LM.AFFINE_SEED, -LM.MAX_ANGLE, LM.MAX_ANGLE, 0),
        "scale": D.uniform_range(key, LM.AFFINE_SEED, *LM.SCALE_RANGE, 1),
        "tx": D.uniform_int(key, LM.AFFINE_SEED, -LM.MAX_SHIFT, LM.MAX_SHIFT, 2),
        "ty": D.uniform_int(key, LM.AFFINE_SEED, -LM.MAX_SHIFT, LM.MAX_SHIFT, 3)})
    border = (GREY / 255.0 - 0.5) / 0.5

    def augment(r):
        from skein.operators import images as IM
        warped = IM.affine_warp(_crop(r, CROP).transpose(1, 2, 0), r.angle, r.scale, r.tx, r.ty, bool(r.flipped), border)
        return (r.file_name, bool(r.flipped), r.angle, r.scale, r.tx, r.ty, CROP,
                warped.astype(np.float32).transpose(2, 0, 1).copy().tobytes())

    return image_by_image(drawn, augment, AUGMENTED)


CROPS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("plate_idx", T.IntegerType()),
    T.StructField("boxed", T.BooleanType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
])


def plate_crops(spark: SparkSession, root: str) -> DataFrame:
    """320 x 64 RGB recogniser crops: box crop and perspective warp per annotated plate.

    Plates are matched to photos by folder and file name (``train/x.jpg``);
    plates whose image is missing are skipped.
    """
    ship_package(spark)
    plates = PJ.plates(spark, root)
    samples = plates.withColumn("ordered", G.order_corners(F.col("box"))) \
        .withColumn("rect", G.rectified_size(F.col("ordered"))) \
        .withColumn("b", G.bounds(G.clip_negative(F.col("box")))) \
        .withColumn("key", F.regexp_extract("file", r"([^/]+/[^/]+)$", 1))
    photos = load(spark, root, "photos")
    ok = (F.col("data").isNotNull() & (F.octet_length("data") == F.col("height") * F.col("width") * F.col("channels")))
    photos = (photos.where(ok & ~F.col("path").contains("/faces/"))
              .select(F.regexp_extract("path", r"([^/]+/[^/]+)$", 1).alias("key"),
                      "height", "width", "channels", "color", "data"))
    joined = samples.join(photos, "key").select(
        "file", "plate_idx", "ordered", "rect", "b", "height", "width", "channels", "color", "data")
    out_w, out_h = PLATE_SIZE

    def run(batches):
        from skein.operators import images as IM
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                img = IM.decode(r.data, r.height, r.width, r.channels, r.color == "BGR").astype(float)
                b = r.b
                box = img[b["y_min"]:b["y_max"], b["x_min"]:b["x_max"]]  # half-open box crop
                rect_w, rect_h = max(int(r.rect["rect_width"]), 1), max(int(r.rect["rect_height"]), 1)
                corners = np.array([list(p) for p in r.ordered], float)
                try:
                    warp = IM.perspective_crop(img, corners, rect_w, rect_h)
                except np.linalg.LinAlgError:
                    warp = None
                for boxed, crop in ((True, box), (False, warp)):
                    if crop is None or crop.shape[0] == 0 or crop.shape[1] == 0:
                        continue
                    res = np.clip(np.rint(IM.resize(crop, out_h, out_w)), 0, 255).astype(np.uint8)
                    out.append((r.file, int(r.plate_idx), boxed, out_w, out_h, res.tobytes()))
            yield pd.DataFrame(out, columns=CROPS.fieldNames())

    return spread(joined).mapInPandas(run, CROPS)


def score_in_batches(df: DataFrame, make_model, input_cols: list[str], output: str,
                return_type=T.DoubleType(), batch_size: int = SCORE_BATCH) -> DataFrame:
    """Run a user model over ``df`` in batches of ``batch_size`` rows, keeping every other column.

    ``make_model()`` is called once per Python worker and must return a
    function from one NumPy array per input column to a NumPy array of
    outputs, as ``pyspark.ml.functions.predict_batch_udf`` expects.
    """
    ship_package(df.sparkSession)
    udf = predict_batch_udf(make_model, return_type=return_type, batch_size=batch_size)
    return df.withColumn(output, udf(*[F.col(c) for c in input_cols]))


def _linear_model(weights, intercept):
    def make():
        w = np.asarray(weights, dtype=np.float64)

        def predict(x1, x2, x3):
            return np.column_stack([x1, x2, x3]).astype(np.float64) @ w + intercept
        return predict
    return make


def batch_score(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Score the regression test rows with the fitted model as a batch-scored user model."""
    out = out_dir or work_dir(spark, "batch_score")
    model = RJ.train_and_save(spark, root, out)
    test = load(spark, root, "regression_rows").where(
        (F.col("split") == "test") & F.col("packed").isNotNull() & (F.size("packed") == 3)
        & RJ.finite_array(F.col("packed")))
    cols = test.select("row_id", *[F.get(F.col("packed"), i).alias(f"x{i + 1}") for i in range(3)])
    return score_in_batches(cols, _linear_model(model.weights, model.intercept), ["x1", "x2", "x3"],
                       "prediction").select("row_id", "prediction")
