"""Jobs that train and compare classifiers, run with small models: what they promise about their results."""

import os

import numpy as np
import pytest
from furlong.plans import modelling
from furlong.plans.results import clean


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_training_rows_leave_the_memory_to_the_fit(spark, root):
    """MLlib keeps its own copy of the rows; a second one would push it to disk."""
    assert not modelling.prepared(spark, root).is_cached


def test_tuning_rows_are_dealt_to_as_few_tasks_as_they_fill(spark, root, monkeypatch):
    """A fit runs a job per tree level, and every task of it costs time."""
    table, given = modelling.prepared(spark, root), []
    monkeypatch.setattr(modelling, "prepared", lambda *_: table.repartition(8))
    monkeypatch.setattr(modelling.tuning, "tune", lambda _, rows, holdout: given.append(rows) or spark.createDataFrame(
        [], "trial int, learning_rate double, depth int, l2 double, iterations int, holdout_f1 double, best boolean"))
    modelling.tune_hyperparameters(spark, root)
    assert given[0].rdd.getNumPartitions() == 1 and given[0].count() == table.filter("split = 'train' and set = 'fit'").count()
