from dataclasses import asdict

import numpy as np
import pytest

from bursalens.llm.model_files import load_model, save_model
from bursalens.llm.quality import QualityModel
from bursalens.llm.toxicity import ToxicityModel
from bursalens.llm.url_filter import UrlModel

MODELS = [
    QualityModel(
        np.eye(3, 2, dtype=np.float32) / 3,
        np.zeros(2),
        np.ones(2),
        ("floor(log2(n_chars))", "lang"),
    ),
    QualityModel(np.zeros((1, 2), np.float32), np.zeros(1), np.ones(1), ()),
    ToxicityModel(np.array([-(2**63), 2**63 - 1]), np.array([0.1, 7.0]), -6.25),
    UrlModel((0.1, -2.0, 1 / 3)),
]


def test_saved_model_round_trips_and_overwrites_previous(spark, tmp_path):
    for model in MODELS:
        save_model(spark, model, str(tmp_path))
        loaded = load_model(spark, str(tmp_path))
        assert repr(loaded) == repr(model)
        np.testing.assert_equal(asdict(loaded), asdict(model))


def test_load_rejects_non_model_table(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "numbers"))
    with pytest.raises(ValueError, match="no model"):
        load_model(spark, str(tmp_path / "numbers"))
