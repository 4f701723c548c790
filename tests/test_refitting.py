"""Fits with all options against plain loops, saved stages, and learning from false alarms."""

import hashlib

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from test_training import _examples
from whisker.operators import patches, training
from whisker.plans.ml import HogFeaturizer, LinearSvmModel

PRESETS = {"shape": (40, 0.5, 0.01, "l2", 1e-4), "texture": (40, 0.5, 0.01, None, 1e-4)}


def _draw(salt, example_id):
    return int(hashlib.md5(f"42:{salt}:{example_id}".encode()).hexdigest()[:8], 16) / 2 ** 32


def test_searches_refuse_options_they_lack(spark):
    params = training.param_grid(spark, "narrow").selectExpr("* EXCEPT (fit_intercept)", "true AS fit_intercept").select(training.PARAMS_SCHEMA.names)
    with pytest.raises(ValueError):
        training.run_search_fits(_examples(spark, n=5), params)
    with pytest.raises(ValueError):
        training.effective_lambda(0.1, "l1")


def test_saved_stages_predict_the_same(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [("i", v, bytes(rng.integers(0, 256, 48 * 48, np.uint8))) for v in ("shape", "texture")] + [("flat", "shape", bytes(48 * 48)), ("none", "shape", None)]
    table = spark.createDataFrame(rows, "image_id string, variant string, data binary")
    described = patches.describe_patches(table).collect()
    assert len(described) == 4 and described[0].features != described[1].features and described[3].features is None
    models = spark.createDataFrame([(v, rng.normal(size=2904).tolist(), 0.0) for v in ("shape", "texture")], "variant string, weights array<double>, intercept double")
    fitted = PipelineModel([HogFeaturizer(), LinearSvmModel(models)])
    fitted.save(str(tmp_path / "stages"))
    loaded = PipelineModel.load(str(tmp_path / "stages"))
    before, after = ({(r.image_id, r.variant): r.margin for r in m.transform(table).collect()} for m in (fitted, loaded))
    assert before == after and before["flat", "shape"] == 0.0
