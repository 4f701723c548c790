"""Spark ML pipeline stages around the featurizer and the SVM search, so the
steps compose with pyspark.ml Pipelines."""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whisker.functions.imaging import TRAINING_HOG, HogConfig
from whisker.operators import patches, training


class HogFeaturizer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the descriptor of each 48 x 48 gray patch (`data`, 2,304 bytes) as
    `features`. `settings` are those of HogConfig, the training preset at first."""

    settings = Param(Params._dummy(), "settings", "descriptor settings by name")

    def __init__(self, settings: dict | None = None):
        super().__init__()
        self._setDefault(settings={"sigma": TRAINING_HOG.sigma, "clip": TRAINING_HOG.clip, "gamma": TRAINING_HOG.gamma})
        if settings is not None:
            self._set(settings=settings)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return patches.describe_patches(dataset, config=HogConfig(**self.getOrDefault(self.settings)))


class LinearSvmModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Per-variant linear model: margin = w . x + intercept, class 1 when the
    margin is strictly above 0. One model per variant is held as a parameter,
    so the stage is saved and loaded with all it needs."""

    fitted = Param(Params._dummy(), "fitted", "variant, weights and intercept of each model")

    def __init__(self, models: DataFrame | None = None):
        super().__init__()
        if models is not None:
            rows = models.select("variant", "weights", "intercept").orderBy("variant").collect()
            self._set(fitted=[[r["variant"], list(r["weights"]), r["intercept"]] for r in rows])

    @property
    def models(self) -> DataFrame:
        return SparkSession.active().createDataFrame(self.getOrDefault(self.fitted), "variant string, weights array<double>, intercept double")

    def setFeaturesCol(self, value: str) -> "LinearSvmModel":
        return self._set(featuresCol=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted = self.models.select("variant", F.lit("fitted").alias("model_id"), "weights", "intercept")
        scored = training.join_models(dataset, fitted)
        margin = training.margin_of(F.col("weights"), F.col(self.getFeaturesCol()), F.col("intercept"))
        return (scored.withColumn("margin", margin)
                .withColumn(self.getPredictionCol(), F.when(F.col("margin") > 0, 1.0).otherwise(0.0))
                .drop("m_variant", "model_id", "weights", "intercept"))


class SvmGridSearch(Estimator, HasLabelCol, HasFeaturesCol):
    """Repeated validation, shortlist and hold-out selection over a grid,
    then a refit of the winner on all rows, per variant. `grid` is 'wide',
    'narrow' or 'preset' (each variant's preset, no search)."""

    grid = Param(Params._dummy(), "grid", "wide, narrow or preset", typeConverter=TypeConverters.toString)
    stateDir = Param(Params._dummy(), "stateDir", "folder that makes a stopped search resumable",
                     typeConverter=TypeConverters.toString)

    def __init__(self, grid: str = "wide", stateDir: str | None = None):
        super().__init__()
        self._setDefault(grid="wide", labelCol="label", featuresCol="features")
        self._set(grid=grid)
        if stateDir is not None:
            self._set(stateDir=stateDir)

    def _fit(self, dataset: DataFrame) -> LinearSvmModel:
        rows = dataset.withColumnRenamed(self.getLabelCol(), "label").withColumnRenamed(self.getFeaturesCol(), "features")
        kind = self.getOrDefault(self.grid)
        if kind == "preset":
            models = training.train_svm(rows)
        else:
            state = self.getOrDefault(self.stateDir) if self.isDefined(self.stateDir) else None
            models = training.search_grid(rows, training.param_grid(rows.sparkSession, kind), state_dir=state)["final"]
        model = LinearSvmModel(models.select("variant", "weights", "intercept"))
        return model.setFeaturesCol(self.getFeaturesCol())

