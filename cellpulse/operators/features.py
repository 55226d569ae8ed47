"""Rolling baselines: trailing row-window means, latency deviation and diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import FeatureSettings
from .series import trailing

FEATURE_COLUMNS = (
    "latency_roll_mean",
    "latency_roll_std",
    "jitter_roll_mean",
    "packet_loss_roll_mean",
    "latency_diff",
    "packet_loss_diff",
)


def add_features(df: DataFrame, w: Window, settings: FeatureSettings = FeatureSettings()) -> DataFrame:
    """Add the six baseline columns over window ``w`` (ordered per series).

    Means skip NULL values and are NULL when the window has none; the sample
    deviation of latency is 0 when fewer than two values are present.
    """
    frame = trailing(w, settings.window_rows)
    means = df.withColumns(
        {
            "latency_roll_mean": F.avg("latency_ms").over(frame),
            "latency_roll_std": F.coalesce(F.stddev_samp("latency_ms").over(frame), F.lit(0.0)),
            "jitter_roll_mean": F.avg("jitter_ms").over(frame),
            "packet_loss_roll_mean": F.avg("packet_loss_pct").over(frame),
        }
    )
    return means.withColumns(
        {
            "latency_diff": F.col("latency_ms") - F.col("latency_roll_mean"),
            "packet_loss_diff": F.col("packet_loss_pct") - F.col("packet_loss_roll_mean"),
        }
    )
