"""Folders of images and text files read as the jobs' tables."""

import os

import numpy as np

from whisker.functions import png
from whisker.operators import detection
from whisker.sources import corpus, models


def _write_jpeg(spark, path, gray):
    """A JPEG file of a gray square, made by the Java runtime."""
    jvm = spark._jvm
    image = jvm.java.awt.image.BufferedImage(64, 64, 5)
    pen = image.createGraphics()
    pen.setColor(jvm.java.awt.Color(gray, gray, gray))
    pen.fillRect(0, 0, 64, 64)
    assert jvm.javax.imageio.ImageIO.write(image, "jpg", jvm.java.io.File(path))


def test_many_models_are_scored_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(detection, "MODELS_PER_PASS", 3)
    content = png.encode_png(np.full((60, 60), 128, np.uint8))
    files = spark.createDataFrame([("scenes/a", content)], "image_id string, content binary")
    flat = spark.createDataFrame([(f"m{i}", [0.0] * 2904, float(i)) for i in range(10)],
                                 "model_id string, weights array<double>, intercept double")
    hits = detection.score_windows(files, flat).select("model_id", "weight").distinct().collect()
    assert {(r.model_id, r.weight) for r in hits} == {(f"m{i}", float(i)) for i in range(10)}
    assert detection.score_windows(files, flat.limit(0)).count() == 0


def test_every_core_gets_several_scanning_tasks(spark):
    files = spark.createDataFrame([("/corpus/a/x.png", 0, bytearray(b""))], "path string, length long, content binary")
    assert detection.images_to_scan(files).rdd.getNumPartitions() >= 4 * spark.sparkContext.defaultParallelism
