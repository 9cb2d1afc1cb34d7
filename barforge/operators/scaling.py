"""Per-window, per-channel scaling of model inputs and the inverse maps for model outputs.

Statistics are computed per group (a context window or a training window) and
channel.  Groups are bounded windows of bars, so window functions partitioned
by the group give each row its group's statistics without a join.

* z-score: ``(x - mean) / (std + 1e-5)`` with the population deviation, clipped.
* log return: ``r = ln(max(x, eps) / max(x_prev, eps))`` (0 at the first bar),
  standardised by the mean and population deviation of all ``r``.
* robust: ``(x - median) / (1.4826 * MAD + eps)`` with exact medians.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHANNELS = ("open", "high", "low", "close", "volume", "amount")
ZSCORE_EPS = 1e-5
EPS = 1e-8
CLIP = 5.0
MAD_SCALE = 1.4826
SOFT_LIMIT = 0.999999


def hard_clip(z: Column, clip: float = CLIP) -> Column:
    return F.least(F.greatest(z, F.lit(-clip)), F.lit(clip))


def soft_clip(z: Column, clip: float = CLIP) -> Column:
    """``clip * tanh(z / clip)``: smooth, keeps order and sign."""
    return F.lit(clip) * F.tanh(z / F.lit(clip))


def soft_unclip(y: Column, clip: float = CLIP) -> Column:
    """Inverse of :func:`soft_clip`, with the argument held inside (-1, 1)."""
    inner = F.least(F.greatest(y / F.lit(clip), F.lit(-SOFT_LIMIT)), F.lit(SOFT_LIMIT))
    return F.lit(clip) * F.atanh(inner)


def zscore(df: DataFrame, group: Sequence[str], channels: Sequence[str] = CHANNELS, prefix: str = "z_",
           clip: float | None = CLIP, keep_stats: Sequence[str] = ()) -> DataFrame:
    """Add ``<prefix><c>`` per channel; ``mean_<c>``/``std_<c>`` kept for ``keep_stats`` channels."""
    w = Window.partitionBy(*group)
    out = df.withColumns({k: v for c in channels for k, v in
                          ((f"mean_{c}", F.avg(c).over(w)), (f"std_{c}", F.stddev_pop(c).over(w)))})
    zs = {}
    for c in channels:
        z = (F.col(c) - F.col(f"mean_{c}")) / (F.col(f"std_{c}") + F.lit(ZSCORE_EPS))
        zs[f"{prefix}{c}"] = hard_clip(z, clip) if clip else z
    drop = [f"{s}_{c}" for c in channels if c not in keep_stats for s in ("mean", "std")]
    return out.withColumns(zs).drop(*drop)


def log_returns(value: Column, prev: Column, first: Column) -> Column:
    """``ln(max(x, eps) / max(prev, eps))``, 0 where ``first`` is true."""
    r = F.log(F.greatest(value, F.lit(EPS)) / F.greatest(prev, F.lit(EPS)))
    return F.when(first, F.lit(0.0)).otherwise(r)


def logreturn_scale(df: DataFrame, group: Sequence[str], channels: Sequence[str] = CHANNELS,
                    prefix: str = "y_", clip: float = CLIP, keep_stats: Sequence[str] = ()) -> DataFrame:
    """Standardise per-channel log returns ``r_<c>`` (already on ``df``) and soft-clip them.

    Keeps ``ret_mean_<c>``/``ret_std_<c>`` for ``keep_stats`` channels.
    """
    w = Window.partitionBy(*group)
    out = df.withColumns({k: v for c in channels for k, v in
                          ((f"ret_mean_{c}", F.avg(f"r_{c}").over(w)), (f"ret_std_{c}", F.stddev_pop(f"r_{c}").over(w)))})
    out = out.withColumns({f"{prefix}{c}": soft_clip((F.col(f"r_{c}") - F.col(f"ret_mean_{c}"))
                                                     / (F.col(f"ret_std_{c}") + F.lit(EPS)), clip) for c in channels})
    drop = [f"ret_{s}_{c}" for c in channels if c not in keep_stats for s in ("mean", "std")]
    return out.drop(*drop)


def robust_stats(df: DataFrame, group: Sequence[str], channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Add ``median_<c>`` and ``mad_<c>`` (exact medians, even counts average the middle pair)."""
    w = Window.partitionBy(*group)
    out = df.withColumns({f"median_{c}": F.percentile(c, 0.5).over(w) for c in channels})
    return out.withColumns({f"mad_{c}": F.percentile(F.abs(F.col(c) - F.col(f"median_{c}")), 0.5).over(w)
                            for c in channels})


def robust_scale(df: DataFrame, group: Sequence[str], channels: Sequence[str] = CHANNELS, prefix: str = "y_",
                 clip: float = CLIP, keep_stats: Sequence[str] = ()) -> DataFrame:
    out = robust_stats(df, group, channels)
    out = out.withColumns({f"{prefix}{c}": soft_clip((F.col(c) - F.col(f"median_{c}"))
                                                     / (F.lit(MAD_SCALE) * F.col(f"mad_{c}") + F.lit(EPS)), clip)
                           for c in channels})
    drop = [f"{s}_{c}" for c in channels if c not in keep_stats for s in ("median", "mad")]
    return out.drop(*drop)
