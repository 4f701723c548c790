"""Text parsers and validators on small tables with odd rows built here, and
on the odd copy of the input tables."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from whisker.runtime import folder_bytes
from whisker.sources import examples, labels, landmarks, models
from whisker.sources.tables import KeyedTable

LINE_DDL = "path string, line_no int, value string"
COORDS = "70 60 118 96 82 94 66 38 84 10 100 44 122 60 148 58 142 88"


def test_parse_landmarks_statuses(spark):
    rows = [
        ("/corpus/faces/b00/a.png.cat", 1, f"9 {COORDS}"),
        ("/corpus/faces/b00/a.png.cat", 1, f"9 {COORDS}"),               # delivered twice
        ("/corpus/faces/b00/b.png.cat", 1, f" 9\t{COORDS} 5 \r"),        # tabs, extra token, \r
        ("/corpus/faces/b00/b.png.cat", 2, f"9 {COORDS}"),               # second line
        ("/corpus/faces/b00/c.png.cat", 1, "9 1 2 3"),                   # short
        ("/corpus/faces/b00/d.png.cat", 1, "9 " + COORDS.replace("38", "4.5")),
        ("/corpus/faces/b00/e.png.cat", 1, "9 " + COORDS.replace("10", "-10")),
    ]
    got = {r.image_id: r for r in landmarks.parse_landmarks(spark.createDataFrame(rows, LINE_DDL)).collect()}
    assert got["faces/b00/a.png"].status == "ok" and got["faces/b00/a.png"].n_lines == 1
    assert [(p.x, p.y) for p in got["faces/b00/a.png"].points][:2] == [(70, 60), (118, 96)]
    assert got["faces/b00/b.png"].status == "ok" and got["faces/b00/b.png"].n_lines == 2
    assert got["faces/b00/c.png"].status == "short" and got["faces/b00/c.png"].points is None
    assert got["faces/b00/d.png"].status == "not_integer"
    assert got["faces/b00/e.png"].points[4].y == -10


def test_parse_label_list(spark):
    rows = [("/lists/b00/cat_test.txt", 1, "000001 -1"), ("/lists/b00/cat_test.txt", 2, "000002  1\r"),
            ("/lists/b00/cat_test.txt", 3, "000003\t0"), ("/lists/b00/cat_test.txt", 4, "   "),
            ("/lists/b00/cat_test.txt", 5, "000004 +1"), ("/lists/b00/cat_test.txt", 6, "000005"),
            ("/lists/b00/cat_test.txt", 7, "000001 1")]
    parsed = labels.parse_label_list(spark.createDataFrame(rows, LINE_DDL))
    got = {r.line_no: (r.name, r.image_file, r.label_text, r.label) for r in parsed.collect()}
    assert got == {1: ("000001", "000001.png", "-1", 0), 2: ("000002", "000002.png", "1", 1),
                   3: ("000003", "000003.png", "0", None), 5: ("000004", "000004.png", "+1", None),
                   6: ("000005", "000005.png", None, None), 7: ("000001", "000001.png", "1", 1)}
    conflicts = {r.name: (r.n_lines, r.labels, r.conflict) for r in labels.label_conflicts(parsed).collect()}
    assert conflicts == {"000001": (2, ["-1", "1"], True)}


def _csv(label, values):
    return ",".join([label] + ["%.8f" % v for v in values])


def test_example_validation_reasons_and_round_trip(spark, tmp_path):
    vals = [i / 3000 for i in range(2904)]
    good = _csv("1.00000000", vals)
    rows = [
        ("/features/shape/b00/hog_pos.data", 1, good),
        ("/features/shape/b00/hog_pos.data", 1, good),                      # delivered twice
        ("/features/shape/b00/hog_pos.data", 2, good + "\r"),                # same line elsewhere
        ("/features/shape/b00/hog_pos.data", 3, ""),
        ("/features/shape/b00/hog_pos.data", 4, good[:5000]),
        ("/features/shape/b00/hog_pos.data", 5, good.replace("0.00033333", "nan", 1)),
        ("/features/shape/b00/hog_pos.data", 6, _csv("-1.00000000", vals)),
        ("/features/texture/b00/hog_neg.data", 1, _csv("0.00000000", vals)),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no long, value string")
    classified = examples.classify_example_lines(lines)
    reasons = {(r.path.split("/")[2], r.line_no): r.reason for r in classified.collect()}
    assert reasons == {("shape", 1): None, ("shape", 2): None, ("shape", 3): "empty", ("shape", 4): "wrong_length",
                       ("shape", 5): "not_number", ("shape", 6): "bad_label", ("texture", 1): None}
    parsed = examples.parse_example_lines(lines)
    ids = {r.line_no: r.example_id for r in parsed.filter(F.col("variant") == "shape").collect()}
    assert ids[1] == ids[2]
    out = examples.export_examples_csv(parsed, str(tmp_path / "csv")).collect()
    assert all(len(r.line) == 31954 for r in out)
    back = examples.parse_example_lines(
        spark.read.text(str(tmp_path / "csv")).select(F.lit("/features/shape/x").alias("path"),
                                                      F.lit(1).cast("long").alias("line_no"), "value"))
    assert max(abs(a - b) for a, b in zip(back.first().features, vals)) <= 5e-9


def test_upsert_examples_is_idempotent(spark, tmp_path):
    vals = [0.5] * 2904
    first = spark.createDataFrame([("/features/shape/b/hog_pos.data", 1, _csv("1.00000000", vals)),
                                   ("/features/shape/b/hog_pos.data", 2, "bad")],
                                  "path string, line_no long, value string")
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    examples.upsert_examples(spark, table, quarantine, first)
    again = examples.upsert_examples(spark, table, quarantine, first)
    assert again.count() == 1
    changed = spark.createDataFrame([("/features/shape/b/hog_pos.data", 1, _csv("0.00000000", vals))],
                                    "path string, line_no long, value string")
    final = examples.upsert_examples(spark, table, quarantine, changed).collect()
    assert len(final) == 1 and final[0].label == 0.0
    assert KeyedTable(spark, table).read().count() == 1


def test_model_layouts_and_provenance(spark):
    weights = ",".join("%.16f" % (i / 10000) for i in range(2905))
    rows = [("/models/weights_12_sha_1768100000_0.0412.model/part-00000", 1, "w"),
            ("/models/weights_12_sha_1768100000_0.0412.model/part-00001", 1, weights),
            ("/models/svm_texture_preset.model/part-00000", 1, weights + "\r"),
            ("/models/svm_texture_old.model/part-00000", 1, weights.rsplit(",", 1)[0]),
            ("/models/weights_7_tex_1769300000_0.0094_FINAL.model/part-00000", 1, weights)]
    parsed = models.parse_model_lines(spark.createDataFrame(rows, LINE_DDL))
    got = {r.model_id: r for r in parsed.collect()}
    assert got["weights_12_sha_1768100000_0.0412.model"].status == "ok"
    assert got["weights_12_sha_1768100000_0.0412.model"].variant == "shape"
    assert abs(got["svm_texture_preset.model"].intercept - 0.2904) < 1e-15
    assert got["svm_texture_old.model"].status == "wrong_length" and got["svm_texture_old.model"].weights is None
    reg = {r.model_id: r for r in models.model_registry_rows(parsed).collect()}
    final = reg["weights_7_tex_1769300000_0.0094_FINAL.model"]
    assert (final.fit_count, final.holdout_error, final.is_final) == (7, 0.0094, True)
    assert reg["svm_texture_preset.model"].fit_count is None
    text = {r.model_id: r.line for r in models.export_models_text(parsed).collect()}
    assert [float(v) for v in text["svm_texture_preset.model"].split(",")] == [i / 10000 for i in range(2905)]


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_parsers_keep_keys_unique_on_tables(spark, name):
    d = tables_dir(name)
    assert landmarks.parse_landmarks_job(spark, d).groupBy("image_id").count().filter("count > 1").count() == 0
    assert models.parse_model_lines_job(spark, d).groupBy("model_id").count().filter("count > 1").count() == 0
    parsed = examples.parse_example_lines_job(spark, d)
    assert parsed.groupBy("path", "line_no").count().filter("count > 1").count() == 0
    distinct_keys = spark.read.parquet(os.path.join(d, "example_lines.parquet")).select("path", "line_no").distinct()
    assert parsed.count() + examples.validate_examples_job(spark, d).count() == distinct_keys.count()


def test_keyed_table_survives_a_stopped_merge(spark, tmp_path, monkeypatch):
    from whisker.sources import tables
    table = KeyedTable(spark, str(tmp_path / "keyed"))
    table.merge(spark.range(5), ["id"])

    def stopping(*_):
        raise RuntimeError("stopped")      # a made-up stop after the rows, before the list

    monkeypatch.setattr(tables, "MAX_LAYERS", 1)
    monkeypatch.setattr(tables.runtime, "folder_bytes", stopping)
    with pytest.raises(RuntimeError):
        table.merge(spark.range(4, 7), ["id"])
    monkeypatch.undo()
    # what a list leaves whose write stopped half-way: a folder without its end mark
    (tmp_path / "keyed/lists/2").mkdir()
    assert table.read().count() == 5
    table.merge(spark.range(4, 7), ["id"])
    assert sorted(r["id"] for r in table.read().collect()) == list(range(7))


def test_merge_writes_only_what_it_is_given(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "keyed"))
    rows = spark.createDataFrame([(i or None, "old") for i in range(20000)], "id int, value string")
    table.merge(rows, ["id"])
    before = folder_bytes(spark, table.path)
    table.merge(spark.createDataFrame([(None, "new")], "id int, value string"), ["id"])
    assert folder_bytes(spark, table.path) - before < before / 10
    got = {r["id"]: r["value"] for r in table.read().collect()}
    assert len(got) == table.read().count() == 20000 and [i for i, v in got.items() if v == "new"] == [None]
    assert table.merge(rows.limit(0), ["id"], deleted=rows.select("id")).count() == 0 and table.read().columns == rows.columns


def test_many_merges_equal_a_dictionary_in_few_layers(spark, tmp_path, monkeypatch):
    from whisker.sources import tables
    monkeypatch.setattr(tables, "MAX_LAYERS", 2)
    table, want = KeyedTable(spark, str(tmp_path / "keyed")), {}
    for turn in range(9):
        new = {(turn * 5 + i) % 17 or None: turn for i in range(4)}
        gone = [(turn * 3) % 17 or None]
        want = {k: v for k, v in want.items() if k not in gone} | new
        table.merge(spark.createDataFrame(list(new.items()), "id int, turn int"), ["id"],
                    deleted=spark.createDataFrame([(k,) for k in gone], "id int"))
        assert sorted(map(repr, map(tuple, table.read().collect()))) == sorted(map(repr, want.items()))
    assert len(table._layers()) <= 4


def test_quarantine_follows_the_last_delivery(spark, tmp_path):
    def deliver(value):
        lines = spark.createDataFrame([("/features/shape/b00/hog_pos.data", 1, value)], "path string, line_no long, value string")
        examples.upsert_examples(spark, str(tmp_path / "t"), str(tmp_path / "q"), lines)
        return KeyedTable(spark, str(tmp_path / "q")).read().count()

    good = ",".join(["1.0"] * 2905)
    assert [deliver("1,2"), deliver("1,2"), deliver(good), deliver(good.replace("1.0", "1e400"))] == [1, 1, 0, 1]


def test_exported_models_read_back(spark, tmp_path):
    from whisker.sources import models
    rows = [("svm_shape_1 %=x.model", "ok", [0.5] * 2904, 0.25)]
    table = spark.createDataFrame(rows, "model_id string, status string, weights array<double>, intercept double")
    models.export_models_text(table, str(tmp_path / "models"))
    lines = [(f"/models/{p.parent.name}/{p.name}", 1, p.read_text()) for p in tmp_path.glob("models/*/part-*")]
    back = models.parse_model_lines(spark.createDataFrame(lines, "path string, line_no int, value string")).collect()
    assert [(r["model_id"], r["weights"], r["intercept"]) for r in back] == [(rows[0][0], rows[0][2], 0.25)]


def test_pixel_files_have_small_row_groups(spark, tmp_path):
    from whisker.sources.corpus import write_images
    images = spark.range(0, 200, 1, 1).selectExpr("CAST(id AS STRING) AS image_id", "'faces' AS folder", "CAST('pixels' AS BINARY) AS data")
    write_images(images, str(tmp_path / "images"))
    footers = [pq.ParquetFile(f).metadata for f in (tmp_path / "images").rglob("*.parquet")]
    sizes = [m.row_group(i).num_rows for m in footers for i in range(m.num_row_groups)]
    assert sum(sizes) == 200 and max(sizes) <= 64
