"""Alignment plans, scan geometry and corpus jobs on built and odd tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from whisker.functions.png import encode_png
from whisker.operators import corpus, patches

POINTS = [(70, 60), (118, 96), (82, 94), (66, 38), (84, 10), (100, 44), (122, 60), (148, 58), (142, 88)]
SIZED_DDL = "image_id string, width int, height int, points array<struct<x:int,y:int>>"


def _plan(spark, variant, width=200, height=160, points=POINTS):
    df = spark.createDataFrame([("img", width, height, points)], SIZED_DDL)
    return patches.alignment_plan(df, variant).first()


def test_alignment_worked_case_texture(spark):
    p = _plan(spark, "texture")
    assert (p.border, p.shift_x, p.shift_y) == (40, 18, -14)
    assert abs(p.angle_deg - 36.8699) < 1e-4
    assert abs(p.scale - 0.5) < 1e-12 and (p.crop_x, p.crop_y) == (46, 35) and p.plan_status == "ok"


def test_alignment_worked_case_shape(spark):
    p = _plan(spark, "shape")
    assert abs(p.scale - 0.475) < 1e-12 and (p.crop_x, p.crop_y) == (38, 23)


def test_alignment_rounding_and_degenerate(spark):
    assert _plan(spark, "texture", 101, 101).shift_x == 50 - 82
    assert _plan(spark, "texture", 103, 103).shift_x == 52 - 82
    same = [POINTS[0], POINTS[0]] + POINTS[2:]
    p = _plan(spark, "texture", points=same)
    assert p.plan_status == "degenerate_anchors" and p.scale is None


def _file_table(spark, items):
    rows = [(p, None, len(c), c) for p, c in items]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")


def test_routing_first_line_wins(spark):
    lines = spark.createDataFrame([("/lists/b00/cat_trainval.txt", 1, "a 0"), ("/lists/b00/cat_trainval.txt", 2, "a -1"),
                                   ("/lists/b00/cat_trainval.txt", 3, "a 1"), ("/lists/b00/cat_trainval.txt", 4, "zz 1")],
                                  "path string, line_no int, value string")
    from whisker.sources.labels import parse_label_list
    files = _file_table(spark, [("/corpus/scenes/b00/a.png", b"x"), ("/corpus/scenes/b01/a.png", b"y")])
    matched = corpus.match_labels_to_files(parse_label_list(lines), corpus.scene_files(files))
    routed = {r.image_id: (r["class"], r.line_no) for r in corpus.curate_scene_corpus(matched).collect()}
    assert routed == {"scenes/b00/a.png": ("negative", 2), "scenes/b01/a.png": ("negative", 2)}
    assert matched.filter(~F.col("matched")).count() == 1


def test_assemble_training_set_matches_sorting(spark):
    rows = [("shape", float(i % 2), f"/p{i % 3}", i, f"id{i % 17}") for i in range(200)]
    ex = spark.createDataFrame(rows, "variant string, label double, path string, line_no long, example_id string")
    got = corpus.assemble_training_set(ex, per_class=30, buckets=4).collect()
    import hashlib
    want = []
    for lab in (0.0, 1.0):
        cls = [r for r in rows if r[1] == lab]
        cls.sort(key=lambda r: (hashlib.md5(f"42:cap:{r[4]}".encode()).hexdigest(), r[2], r[3]))
        want += [(r[2], r[3]) for r in cls[:30]]
    assert sorted((r.path, r.line_no) for r in got) == sorted(want)


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="needs the input tables")
def test_corpus_jobs_on_odd_tables(spark):
    odd = os.path.join(os.path.dirname(tables_dir("sf0.01")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    report = corpus.corpus_quality_report_job(spark, odd).collect()
    files = spark.read.parquet(os.path.join(odd, "image_files.parquet")).count()
    assert sum(r.n_files for r in report) == files
    stats = corpus.corpus_stats_job(spark, odd).collect()
    assert sum(r.n_files for r in stats) == sum(r.n_images for r in report)
    attached = corpus.attach_landmarks_job(spark, odd)
    assert attached.groupBy("image_id").count().filter("count > 1").count() == 0


def test_describe_patches_matches_kernel(spark):
    from whisker.functions.imaging import hog_descriptor
    rng = np.random.default_rng(9)
    patch = rng.integers(0, 256, (48, 48)).astype(np.uint8)
    table = spark.createDataFrame([("a", bytearray(patch.tobytes())), ("b", bytearray(b"short"))],
                                  "image_id string, data binary")
    got = {r.image_id: r.features for r in patches.describe_patches(table).collect()}
    assert np.allclose(got["a"], hog_descriptor(patch)) and got["b"] is None
