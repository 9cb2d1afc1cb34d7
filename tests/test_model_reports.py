"""Tokenizer reports and the resumable training job against values worked out directly."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barforge.operators.models import COARSE_BITS, FINE_BITS
from barforge.plans.features import numbered_bars
from barforge.plans.models import fit_tokenizer, quantization_report, train_forecaster

DIMS, COARSE = 20, 10


def _entropy(p: np.ndarray) -> np.ndarray:
    return -(p * np.log(p) + (1 - p) * np.log(1 - p))


def test_quantization_report_equals_numpy(spark, tmp_path):
    x = np.random.default_rng(5).normal(size=(60, 24)).astype(np.float32)
    x[3, 2], x[4, :DIMS] = np.nan, 0.0
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100, None), (101, [1.0] * (DIMS - 1))]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = quantization_report(spark, str(tmp_path)).collect()
    assert len(got) == 1

    kept = np.nan_to_num(x[:, :DIMS].astype(float))
    z = kept / np.maximum(np.linalg.norm(kept, axis=1, keepdims=True), 1e-12)
    full = np.where(z > 0, 1, -1) / np.sqrt(DIMS)
    coarse = full * (np.arange(DIMS) < COARSE)
    p = 1 / (1 + np.exp(-4 * z / np.sqrt(DIMS)))
    commit, mse_coarse = ((z - full) ** 2).sum(axis=1).mean(), ((z - coarse) ** 2).mean()
    h_row, h_mean = _entropy(p).sum(axis=1).mean(), _entropy(p.mean(axis=0)).sum()
    loss = 0.05 * commit + 0.05 * (h_row - 1.1 * h_mean)
    want = {"n": 60, "mse_coarse": mse_coarse, "mse_full": commit / DIMS, "commit": commit, "h_row": h_row, "h_mean": h_mean,
            "quantizer_loss": loss, "total_loss": (mse_coarse + commit / DIMS + loss) / 2}
    assert got[0].asDict() == pytest.approx(want, rel=1e-9)


def test_decoder_covers_all_bars(spark, sf001):
    codes = fit_tokenizer(spark, sf001).toPandas()
    sizes = numbered_bars(spark, sf001).groupBy("symbol").count().agg(F.sum(F.col("count") - 1)).first()[0]
    assert codes["n"].sum() == sizes
    assert not codes.duplicated(["s1", "s2"]).any()
    assert codes["s1"].between(0, (1 << COARSE_BITS) - 1).all() and codes["s2"].between(0, (1 << FINE_BITS) - 1).all()
    means, share = np.stack(codes["mean_bar"]), codes["n"].to_numpy() / codes["n"].sum()
    # Standardised bars have mean 0 and variance 1; codes must tell a good part of that variance.
    assert share @ means == pytest.approx(np.zeros(means.shape[1]), abs=1e-6)
    assert (share @ means ** 2).mean() > 0.3


def test_training_resumes_after_a_stop(spark, sf001, tmp_path):
    first = {r.step: r for r in train_forecaster(spark, sf001, str(tmp_path)).collect()}
    assert not any(r.resumed for r in first.values())
    clean = spark.read.parquet(f"{tmp_path}/clean_bars")
    lengths = [r["count"] for r in clean.groupBy("symbol", "segment_id").count().collect()]
    assert first["clean_bars"].n_rows == sum(lengths) > 0
    assert first["windows"].n_rows == sum(n // 512 for n in lengths)
    assert first["tokens"].n_rows == sum(n - 1 for n in lengths)
    (tmp_path / "token_model" / "_SUCCESS").unlink()
    second = {r.step: r for r in train_forecaster(spark, sf001, str(tmp_path)).collect()}
    assert {s for s, r in second.items() if not r.resumed} == {"token_model"}
    assert {s: r.n_rows for s, r in second.items()} == {s: r.n_rows for s, r in first.items()}
