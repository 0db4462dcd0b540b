"""The histogram AUC against the exact one."""

import pytest

from binscore.plans.metric_jobs import auc, auc_approx


@pytest.mark.parametrize("buckets, error", [(4096, 1e-9), (16, 1 / 32)])
def test_histogram_auc_is_near_the_exact_one(spark, data_root, buckets, error):
    exact = auc(spark, f"{data_root}/sf0.01").first()
    near = auc_approx(spark, f"{data_root}/sf0.01", buckets).first()
    assert (near.n_bad, near.n_good) == (exact.n_bad, exact.n_good)
    assert near.auc == pytest.approx(exact.auc, abs=error)
