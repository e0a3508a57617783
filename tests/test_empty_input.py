"""Empty-input tests for jobs that have no SQL reference definition."""

import pytest

from blotterflow.errors import SnapshotNotFoundError
from blotterflow.plans.catalog import JOBS


@pytest.mark.parametrize("name", ["train_then_score", "concurrent_train_and_score"])
def test_scoring_raises_when_training_produces_no_snapshot(spark, empty_dir, name):
    with pytest.raises(SnapshotNotFoundError):
        JOBS[name](spark, empty_dir)
