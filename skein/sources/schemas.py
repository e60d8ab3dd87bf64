"""Explicit schemas of the raw tables the jobs receive.

Reading with a declared schema keeps a job stable when a file carries extra
columns or a writer widens a type, and lets streaming sources start without
inference.
"""

from pyspark.sql import types as T

_ts = T.TimestampType()

PERF_LISTS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("rank1_gflops", T.DoubleType()),
    T.StructField("rank500_gflops", T.DoubleType()),
    T.StructField("sum_gflops", T.DoubleType()),
])

FEATURE_VECTORS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("source", T.StringType()),
])

REGRESSION_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("packed", T.ArrayType(T.DoubleType())),
])

LANDMARK_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

POINT_REQUESTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("point_ids", T.StringType()),
])

LANDMARK_PREDICTIONS = T.StructType([
    T.StructField("pred_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("points", T.ArrayType(T.FloatType())),
    T.StructField("scale_coef", T.DoubleType()),
    T.StructField("margin_x", T.IntegerType()),
    T.StructField("margin_y", T.IntegerType()),
])

PHOTOS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", _ts),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("color", T.StringType()),
    T.StructField("data", T.BinaryType()),
])

PLATE = T.StructType([
    T.StructField("box", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("text", T.StringType()),
])

PLATE_ANNOTATIONS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("nums", T.ArrayType(PLATE)),
])

DETECTIONS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("boxes", T.ArrayType(T.ArrayType(T.FloatType()))),
    T.StructField("labels", T.ArrayType(T.IntegerType())),
    T.StructField("scores", T.ArrayType(T.FloatType())),
    T.StructField("quads", T.ArrayType(T.ArrayType(T.ArrayType(T.IntegerType())))),
    T.StructField("scored_at", _ts),
])

PLATE_LOGITS = T.StructType([
    T.StructField("logit_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("det_idx", T.IntegerType()),
    T.StructField("view", T.StringType()),
    T.StructField("logits", T.ArrayType(T.ArrayType(T.FloatType()))),
])

HAND_STEPS = T.StructType([
    T.StructField("step_id", T.LongType()),
    T.StructField("table_id", T.LongType()),
    T.StructField("episode_id", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("policy", T.StringType()),
    T.StructField("ts", _ts),
    T.StructField("player_sum", T.IntegerType()),
    T.StructField("dealer_card", T.IntegerType()),
    T.StructField("usable_ace", T.BooleanType()),
    T.StructField("true_count", T.DoubleType()),
    T.StructField("action", T.IntegerType()),
    T.StructField("reward", T.DoubleType()),
    T.StructField("done", T.BooleanType()),
    T.StructField("cards", T.ArrayType(T.IntegerType())),
    T.StructField("reshuffled", T.BooleanType()),
])

BOARD_STEPS = T.StructType([
    T.StructField("move_id", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("learner_id", T.LongType()),
    T.StructField("opponent", T.StringType()),
    T.StructField("board_size", T.IntegerType()),
    T.StructField("ply", T.IntegerType()),
    T.StructField("turn", T.IntegerType()),
    T.StructField("board", T.StringType()),
    T.StructField("action", T.IntegerType()),
    T.StructField("reward", T.DoubleType()),
    T.StructField("done", T.BooleanType()),
    T.StructField("checkpoint", T.IntegerType()),
    T.StructField("learner_side", T.IntegerType()),
    T.StructField("ts", _ts),
    T.StructField("logged_at", _ts),
])

SCHEMAS = {
    "perf_lists": PERF_LISTS,
    "feature_vectors": FEATURE_VECTORS,
    "regression_rows": REGRESSION_ROWS,
    "landmark_lines": LANDMARK_LINES,
    "point_requests": POINT_REQUESTS,
    "landmark_predictions": LANDMARK_PREDICTIONS,
    "photos": PHOTOS,
    "plate_annotations": PLATE_ANNOTATIONS,
    "detections": DETECTIONS,
    "plate_logits": PLATE_LOGITS,
    "hand_steps": HAND_STEPS,
    "board_steps": BOARD_STEPS,
}
