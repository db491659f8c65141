"""One cross-validation for every kind of learner."""

import numpy as np
import pytest
from spindle.operators import learners as L
from spindle.operators import prep
from spindle.plans import models
from spindle.plans.points import valid_points


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return prep.folds(L.with_vector(valid_points(spark, small_dir)), 5, 42).cache()


def test_logistic_strength_holds_for_population_deviations(spark, small_dir, rows):
    """With c = 1 on all rows the fit is that of the plain penalised regression."""
    model = models._logistic_fit(1.0)(rows).stages[-1]
    n = rows.count()
    expected = {r.term: r.coef for r in models.logistic_penalty_grid(spark, small_dir, (1.0,)).filter("penalty = 'l2'").collect()}
    got = model.coefficients.toArray() / np.sqrt(n / (n - 1))
    assert got == pytest.approx([expected[f"f{j}"] for j in range(12)], abs=1e-4)
