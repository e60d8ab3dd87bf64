"""Streaming policy values over the blackjack step log.

The stream keeps the distinct steps of each hand (``episode_id``); a hand is a handful of
decisions, so this is small.  Whenever a batch changes a hand, what the hand now adds to its
policy's totals is written and replaces what it added before, so late steps and repeated
deliveries are handled without re-reading history.  The policy values are sums over hands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.context import work_dir
from skein.streaming.common import latest_rows, stream_table

DELTA_SCHEMA = T.StructType([
    T.StructField("policy", T.StringType()),
    T.StructField("d_hands", T.LongType()),
    T.StructField("d_return", T.DoubleType()),
])


def hand_contributions(steps: DataFrame) -> DataFrame:
    """(episode_id, policy, d_hands, d_return): what each hand adds to its policy; unfinished ones add no hand."""
    own = F.sort_array(F.collect_set(F.struct("step", "step_id", "done", "reward", "policy")))      # copies are equal
    complete = ((F.transform("own", lambda s: s["step"]) == F.sequence(F.lit(0), F.size("own") - 1))
                & (F.size(F.filter("own", lambda s: s["done"])) == 1) & F.element_at("own", -1)["done"])
    total = F.aggregate("own", F.lit(0.0), lambda sum_, s: sum_ + F.coalesce(s["reward"].cast("double"), F.lit(0.0)))
    return steps.groupBy("episode_id").agg(own.alias("own")).select(
        "episode_id", F.get("own", F.lit(0))["policy"].alias("policy"), complete.cast("long").alias("d_hands"),
        F.when(complete, total).otherwise(0.0).alias("d_return"))


def policy_values(deltas: DataFrame) -> DataFrame:
    """Per policy: complete hands and their mean return, from contribution rows."""
    totals = deltas.groupBy("policy").agg(F.sum("d_hands").alias("hands"), F.sum("d_return").alias("ret"))
    return totals.where(F.col("hands") > 0).select(
        "policy", F.col("hands").cast("long"), (F.col("ret") / F.col("hands")).alias("mean_return"))


def policy_value_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                        source_dir: str | None = None, glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available, then return the per-policy values.

    Rerunning with the same ``out_dir`` resumes from the saved progress and
    only processes files that arrived since.
    """
    out = out_dir or work_dir(spark, "policy_value_stream")
    src = stream_table(spark, source_dir or root, "hand_steps", glob, max_files_per_trigger)
    hands = latest_rows(hand_contributions(src), "episode_id", out)
    result = policy_values(hands.select(*DELTA_SCHEMA.fieldNames()))
    result.write.mode("overwrite").parquet(f"{out}/result")
    return spark.read.parquet(f"{out}/result")
