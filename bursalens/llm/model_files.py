"""Save and load fitted URL, toxicity and quality models, so later crawls are scored with the same model."""

from __future__ import annotations

import io
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from bursalens.llm.quality import QualityModel
from bursalens.llm.toxicity import ToxicityModel
from bursalens.llm.url_filter import UrlModel
from bursalens.sources import locations
from bursalens.sources.literals import literal_table

Model = QualityModel | ToxicityModel | UrlModel

_SCHEMA = "kind string, arrays binary"
_READERS = {
    "QualityModel": lambda metadata, **arrays: QualityModel(
        metadata=tuple(metadata.tolist()), **arrays
    ),
    "ToxicityModel": lambda bias, **arrays: ToxicityModel(bias=float(bias), **arrays),
    "UrlModel": lambda weights: UrlModel(tuple(weights.tolist())),
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save the model as a single-row Parquet table, overwriting `path`. Stores plain arrays and no code."""
    buffer = io.BytesIO()
    np.savez(buffer, **asdict(model))
    row = (type(model).__name__, buffer.getvalue())
    locations.overwrite(literal_table(spark, [row], _SCHEMA), path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the model that `save_model` wrote to `path`. Raise ValueError if the table contains no model."""
    row = locations.read(spark, path, _SCHEMA).first()
    if row is None or row.kind not in _READERS:
        raise ValueError(f"{path} holds no model.")
    return _READERS[row.kind](**np.load(io.BytesIO(row.arrays)))
