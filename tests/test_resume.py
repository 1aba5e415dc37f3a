import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsieve.operators.features import feature_settings
from mailsieve.operators.trainer import FourModelTrainer
from mailsieve.plans.common import featurised_training
from mailsieve.sources.model_store import ModelStore, SettingsMismatch


def _final(store, model):
    return store.read_latest(model).collect()


def test_replayed_batch_counts_once(spark, sf001):
    store = ModelStore(spark, tempfile.mkdtemp(prefix="replay-"))
    trainer = FourModelTrainer(store, feature_settings("subject"))
    rows = featurised_training(spark, sf001).cache()
    trainer.update(rows.filter(F.col("batch_id") <= 2))
    trainer.update(rows.filter(F.col("batch_id") == 2))  # the same batch delivered again
    trainer.update(rows.filter(F.col("batch_id") > 2))
    reference = ModelStore(spark, tempfile.mkdtemp(prefix="ref-"))
    FourModelTrainer(reference, feature_settings("subject")).update(rows)
    assert sorted(store.read_latest("nb").collect()) == sorted(reference.read_latest("nb").collect())


def test_settings_mismatch_is_refused(spark, sf001):
    store = ModelStore(spark, tempfile.mkdtemp(prefix="settings-"))
    rows = featurised_training(spark, sf001).filter(F.col("batch_id") <= 1)
    FourModelTrainer(store, feature_settings("subject")).update(rows)
    with pytest.raises(SettingsMismatch):
        store.read_latest("nb", settings=feature_settings("message"))
