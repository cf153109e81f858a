"""Low-rank factors judged by held-out accuracy.

A rank-2 matrix is built from known factors; factors learnt from 80% of its
cells must predict the other 20% far better than the mean of the training
cells.  On the stored matrix M the learnt factors must fit the observed cells
better than that mean, too."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphmat.operators import matrix
from graphmat.plans import queries
from tests.conftest import data_dir


def rmse(pairs):
    pairs = list(pairs)
    return math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))


def test_factors_predict_held_out_cells_of_a_rank_two_matrix(spark):
    rng = np.random.default_rng(3)
    rows, cols = rng.normal(size=(40, 2)), rng.normal(size=(30, 2))
    cells = [(i, j, float(rows[i] @ cols[j])) for i in range(40) for j in range(30)]
    df = spark.createDataFrame(cells, "i bigint, j bigint, v double")
    held = F.pmod(F.xxhash64("i", "j"), F.lit(5)) == 0
    train, test = df.filter(~held), df.filter(held)
    factors = matrix.low_rank_factors(train, rank=4, iterations=20, reg=0.01)
    predicted = matrix.predict_cells(factors, test).collect()
    assert len(predicted) == test.count()
    mean = train.agg(F.avg("v")).first()[0]
    model_error = rmse((r["v"], r["prediction"]) for r in predicted)
    mean_error = rmse((r["v"], mean) for r in predicted)
    assert model_error < 0.25 * mean_error


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_factors_of_stored_matrix_fit_its_cells(spark, scale):
    factors = queries.matrix_low_rank_factorization(spark, data_dir(scale))
    assert factors.schema.simpleString() == "struct<side:string,index:bigint,factors:array<double>>"
    cells = matrix.sum_cells(
        spark.read.parquet(f"{data_dir(scale)}/matrix_entries.parquet")
        .filter((F.col("matrix") == "M") & F.col("v").isNotNull())
        .select("i", "j", "v")
    )
    sides = {(r["side"], r["index"]) for r in factors.select("side", "index").collect()}
    assert {("row", r["i"]) for r in cells.select("i").distinct().collect()} <= sides
    assert {("col", r["j"]) for r in cells.select("j").distinct().collect()} <= sides
    fitted = matrix.predict_cells(factors, cells).collect()
    mean = sum(r["v"] for r in fitted) / len(fitted)
    assert rmse((r["v"], r["prediction"]) for r in fitted) < rmse((r["v"], mean) for r in fitted)
