"""A forest for every ticker, by its laws."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barforge import catalog
from barforge.operators import ticker_forests
from barforge.operators.features import add_features
from barforge.operators.forest import ForestSettings
from barforge.plans import forecast, ticker_models


def _output(x, y, at, **settings):
    settings = ForestSettings(**settings)
    forest = ticker_forests.grow_forest(x, y, settings)
    return ticker_forests.forest_output(pd.Series(forest | {"trees": settings.num_trees, "least": y.min(), "greatest": y.max()}), at)


def test_a_forest_learns_a_step_and_odd_rows():
    random = np.random.default_rng(1)
    x = random.normal(size=(600, 2))
    y = np.where(x[:, 0] > 0.3, 50.0, 10.0) + np.where(x[:, 1] > 0, 5.0, 0.0)
    at = np.array([[1.0, 1.0], [1.0, -1.0], [-1.0, 1.0], [-1.0, -1.0]])
    assert _output(x, y, at) == pytest.approx([55, 50, 15, 10], abs=0.5)
    # The first split of a tree without noise is the one that a search over all thresholds finds.
    errors = {t: sum(side.var() * len(side) for side in (y[x[:, 0] <= t], y[x[:, 0] > t])) for t in np.sort(x[:, 0])[:-1]}
    assert abs(ticker_forests.grow_forest(x, y, ForestSettings(max_bins=1000))["threshold"][0] - min(errors, key=errors.get)) < 0.05
    assert _output(x[:1], y[:1], at).tolist() == [y[0]] * 4
    assert _output(np.ones((9, 2)), np.arange(9.0), at, max_depth=3).tolist() == [_output(np.ones((9, 2)), np.arange(9.0), at[:1])[0]] * 4
    infinite = np.where(x > 1.5, np.inf, x)
    assert np.isfinite(_output(infinite, y, infinite)).all()
    assert _output(x, y, at, max_depth=0) == pytest.approx([y.mean()] * 4, abs=3)


def test_every_ticker_has_the_better_model(spark, sf001, tmp_path):
    featured = add_features(catalog.stored_current(spark, sf001)).checkpoint()
    cutoff = dt.date(2023, 1, 1)
    found = ticker_models.compare_ticker_models(spark, featured, str(tmp_path / "a"), cutoff).toPandas().set_index(ticker_forests.TICKER)
    days = forecast.next_day_rows(featured).checkpoint()
    train = forecast.training_days(days, cutoff)
    assert found.index.is_unique and len(found) == days.select(*ticker_forests.TICKER).distinct().count()
    assert found["train_rows"].sum() == train.count() and found["test_rows"].sum() == days.where("actual is not null").count() - train.count()
    assert ((found["own_mae"] < found["shared_mae"]) == (found["chosen"] == "own")).all() and set(found["chosen"]) == {"own", "shared"}
    assert found["own_mae"].isna().equals((found["train_rows"] == 0) | (found["test_rows"] == 0))
    bounds = train.groupBy(*ticker_forests.TICKER).agg(F.min("Volume").alias("least"), F.max("Volume").alias("greatest")).toPandas()
    own = found[found["chosen"] == "own"].join(bounds.set_index(ticker_forests.TICKER))
    assert own["forecast"].between(own["least"], own["greatest"]).all()

    # A saved model gives the same forecast, and other tickers' rows don't change it.
    name, symbol = own.index[0]
    one = featured.where((F.col("SecurityName") == name) & (F.col("Symbol") == symbol))
    forest = ticker_models.load_ticker_forest(spark, str(tmp_path / "a"), name, symbol)
    last = forecast.next_day_rows(one).where("next_date is null")
    assert ticker_forests.score_by_ticker(last, forest).first()["own"] == own["forecast"].iloc[0]
    alone = ticker_models.compare_ticker_models(spark, one, str(tmp_path / "b"), cutoff).first()
    assert alone["own_mae"] == pytest.approx(own["own_mae"].iloc[0], rel=1e-12)
