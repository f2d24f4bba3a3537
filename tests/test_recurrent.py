"""The recurrent forecaster: right gradients, and it learns what a straight line cannot."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression

from marketweave.operators.recurrent import RecurrentForecaster, first_weights, gradient, run_network


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(1)
    x, y, hidden = rng.normal(size=(5, 4)), rng.normal(size=5), 3
    weights = first_weights(hidden, 2) + rng.normal(0, 0.1, len(first_weights(hidden, 2)))

    def loss(w):
        return ((run_network(w, x, hidden) - y) ** 2).mean() / 2

    nudges = np.eye(len(weights)) * 1e-5
    want = [(loss(weights + d) - loss(weights - d)) / 2e-5 for d in nudges]
    assert np.allclose(gradient(weights, x, y, hidden), want, atol=1e-8)


def test_learns_a_bend_that_least_squares_misses(spark):
    # Made-up sequences: the next change is the size of the last one, whatever its sign.
    steps = np.random.default_rng(3).normal(size=(1500, 4))
    values = np.cumsum(steps, axis=1)
    rows = [(v.tolist(), float(v[-1] + abs(s[-1]))) for v, s in zip(values, steps)]
    data = spark.createDataFrame(rows, "inputs array<double>, label double").repartition(3).withColumn(
        "features", array_to_vector("inputs"))

    def error(model):
        return model.transform(data).selectExpr("avg(pow(prediction - label, 2))").first()[0]

    assert error(RecurrentForecaster(rate=0.02).fit(data)) < 0.3 * error(LinearRegression().fit(data))


def test_without_rows_the_last_value_is_forecast(spark):
    data = spark.createDataFrame([([1.0, 2.0], 5.0)], "inputs array<double>, label double").withColumn(
        "features", array_to_vector("inputs"))
    model = RecurrentForecaster().fit(data.where("label < 0"))
    assert model.transform(data).first()["prediction"] == 2.0
