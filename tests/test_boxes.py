"""Grouping, best box, overlaps, suppression and pick on small box tables,
checked against worked cases and a brute-force greedy suppression."""

import random

from pyspark.sql import functions as F

from whisker.operators import boxes

GROUP_DDL = "run_id long, image_path string, group_id int, x1 int, y1 int, x2 int, y2 int, n_hits int, score double"


def _groups(spark, rows):
    return spark.createDataFrame([(1, "img", i, *r) for i, r in enumerate(rows)], GROUP_DDL)


def _boxes(df):
    return [(r.x1, r.y1, r.x2, r.y2) for r in df.orderBy("rank").collect()]


A, B, C = (0, 0, 48, 48, 2, 2.0), (4, 4, 52, 52, 2, 0.5), (100, 100, 148, 148, 2, 1.0)


def test_suppress_worked_cases(spark):
    assert _boxes(boxes.suppress_boxes(_groups(spark, [A, B, C]))) == [(100, 100, 148, 148), (4, 4, 52, 52)]
    nested = _groups(spark, [(0, 0, 100, 100, 2, 1.0), (40, 40, 60, 60, 2, 5.0)])
    assert _boxes(boxes.suppress_boxes(nested)) == [(0, 0, 100, 100)]
    chain = _groups(spark, [(0, y, 48, y + 48, 2, 1.0) for y in (0, 12, 24)])
    assert _boxes(boxes.suppress_boxes(chain)) == [(0, 24, 48, 72), (0, 0, 48, 48)]


def test_suppress_is_idempotent(spark):
    kept = boxes.suppress_boxes(_groups(spark, [A, B, C]))
    again = boxes.suppress_boxes(kept.withColumn("group_id", F.col("rank")).withColumn("n_hits", F.lit(2)))
    assert _boxes(again) == _boxes(kept)


def _greedy(bs, thr=0.6):
    order = sorted(bs, key=lambda b: (b[3], b[4], b[0], b[2], b[1]), reverse=True)
    kept = []
    remaining = list(order)
    while remaining:
        top = remaining.pop(0)
        kept.append(top)

        def cover(b):
            ow = max(0, min(top[2], b[2]) - max(top[0], b[0]) + 1)
            oh = max(0, min(top[3], b[3]) - max(top[1], b[1]) + 1)
            return ow * oh / ((b[2] - b[0] + 1) * (b[3] - b[1] + 1))

        remaining = [b for b in remaining if cover(b) <= thr]
    return [(b[0], b[1], b[2], b[3]) for b in kept]


def test_suppress_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(40):
        x, y, s = rnd.randint(0, 200), rnd.randint(0, 200), rnd.choice([48, 72, 108])
        rows.append((x, y, x + s, y + s, 2, round(rnd.random(), 3)))
    want = _greedy([(r[0], r[1], r[2], r[3], r[5]) for r in rows])
    assert _boxes(boxes.suppress_boxes(_groups(spark, rows))) == want


def test_pick_worked_cases(spark):
    g = _groups(spark, [A, B, C])
    picked = boxes.pick_box(boxes.suppress_boxes(g), boxes.best_detection(g)).collect()
    assert [(r.x1, r.y1, r.x2, r.y2) for r in picked] == [(4, 4, 52, 52)]
    assert abs(picked[0].ratio - 0.8403) < 1e-4
    g2 = _groups(spark, [A, (11, 11, 59, 59, 2, 1.0)])
    assert boxes.pick_box(boxes.suppress_boxes(g2), boxes.best_detection(g2)).count() == 0


def test_best_detection_cutoff_and_ties(spark):
    g = _groups(spark, [(5, 5, 53, 53, 2, 0.0), (1, 5, 49, 53, 2, 0.0)])
    got = boxes.best_detection(g, cutoff=0.0).collect()
    assert [(r.x1, r.score) for r in got] == [(1, 0.0)]
    assert boxes.best_detection(g, cutoff=0.1).count() == 0


def test_box_overlaps_pairs_both_orders(spark):
    g = _groups(spark, [A, B, C])
    rows = boxes.box_overlaps(g).collect()
    assert len(rows) == 2
    r = [x for x in rows if x.a_x1 == 0][0]
    assert r.inter == 44 * 44 and abs(r.cover_a - 44 * 44 / 48 ** 2) < 1e-12
    inclusive = boxes.box_overlaps(g, inclusive=True).collect()
    assert sorted(x.inter for x in inclusive) == [45 * 45, 45 * 45]


def test_box_overlaps_matches_all_pairs(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(30):
        x, y, s = rnd.randint(-20, 250), rnd.randint(-20, 250), rnd.choice([48, 72, 160])
        rows.append((x, y, x + s, y + s, 2, 1.0))
    want = set()
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            dx = min(a[2], b[2]) - max(a[0], b[0])
            dy = min(a[3], b[3]) - max(a[1], b[1])
            if i != j and dx > 0 and dy > 0:
                want.add((a[:4], b[:4], dx * dy))
    got = {((r.a_x1, r.a_y1, r.a_x2, r.a_y2), (r.b_x1, r.b_y1, r.b_x2, r.b_y2), r.inter)
           for r in boxes.box_overlaps(_groups(spark, rows)).collect()}
    assert got == want


HIT_DDL = ("run_id long, image_path string, scanned_at timestamp, level int, x int, y int, "
           "w int, h int, weight double, model_path string")


def test_hits_to_detections_ignores_repeats(spark):
    rows = [(1, "/corpus/scenes/b00/1.png", None, 0, x, 0, 48, 48, 1.0 + x / 100, "m") for x in (0, 8, 16)]
    rows += [(1, "/corpus/scenes/b00/1.png", None, 0, 100, 100, 48, 48, 0.5, "m")]     # lone hit
    once = boxes.hits_to_detections(spark.createDataFrame(rows, HIT_DDL)).collect()
    twice = boxes.hits_to_detections(spark.createDataFrame(rows + rows[:2], HIT_DDL)).collect()
    assert [(r.x1, r.y1, r.x2, r.y2) for r in once] == [(8, 0, 56, 48)]
    assert once == twice


def test_fused_chain_equals_composed_operators(spark):
    rnd = random.Random(3)
    rows = []
    for run in (1, 2):
        for img in ("/corpus/scenes/b00/a.png", "/corpus/faces/b00/b.png"):
            for _ in range(60):
                s = rnd.choice([48, 72, 108])
                rows.append((run, img, None, 0, rnd.randint(0, 60) // 4 * 4, rnd.randint(0, 60) // 4 * 4,
                             s, s, round(rnd.uniform(-0.2, 2.0), 3), "m"))
    hits = spark.createDataFrame(rows + rows[:10], HIT_DDL)
    cols = ["run_id", "image_path", "x1", "y1", "x2", "y2", "score"]
    fused = sorted(tuple(r) for r in boxes.hits_to_detections(hits).select(*cols).collect())
    composed = sorted(tuple(r) for r in boxes.hits_to_detections_composed(hits).select(*cols).collect())
    assert fused == composed and len(fused) > 0


def test_fused_chain_on_table(spark):
    import os
    from conftest import tables_dir
    hits = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "window_hits.parquet"))
    cols = ["run_id", "image_path", "x1", "y1", "x2", "y2", "score"]
    fused = sorted(tuple(r) for r in boxes.hits_to_detections(hits).select(*cols).collect())
    composed = sorted(tuple(r) for r in boxes.hits_to_detections_composed(hits).select(*cols).collect())
    assert fused == composed


def test_results_do_not_depend_on_partitioning(spark):
    rnd = random.Random(5)
    rows = []
    for run in (1, 2, 3):
        for img in range(6):
            for _ in range(25):
                s = rnd.choice([48, 72])
                rows.append((run, f"/corpus/scenes/b00/{img}.png", None, 0, rnd.randint(0, 40) // 4 * 4,
                             rnd.randint(0, 40) // 4 * 4, s, s, round(rnd.uniform(0, 2), 3), "m"))
    hits = spark.createDataFrame(rows, HIT_DDL)
    cols = ["run_id", "image_path", "x1", "y1", "x2", "y2", "score"]
    one = sorted(tuple(r) for r in boxes.hits_to_detections(hits.repartition(1)).select(*cols).collect())
    many = sorted(tuple(r) for r in boxes.hits_to_detections(hits.repartition(7)).select(*cols).collect())
    assert one == many and len(one) > 0
    g1 = sorted(tuple(r) for r in boxes.group_hits(hits.repartition(1)).collect())
    g2 = sorted(tuple(r) for r in boxes.group_hits(hits.repartition(5)).collect())
    assert g1 == g2


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_detection_chain_shuffles_once_and_pushes_the_filter(spark):
    import os
    from conftest import tables_dir
    hits = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "window_hits.parquet"))
    plan = _plan(boxes.hits_to_detections(hits))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "GreaterThanOrEqual(weight,0.0)" in plan


def test_path_listing_reads_only_the_path_column(spark):
    import os
    from conftest import tables_dir
    from whisker.sources import corpus as corpus_src
    files = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "image_files.parquet"))
    plan = _plan(corpus_src.list_corpus_files(files))
    assert "ReadSchema: struct<path:string>" in plan


def test_fused_chain_with_groups_larger_than_an_arrow_batch(spark):
    rnd = random.Random(17)
    rows = []
    for run in (1, 2):
        for _ in range(1500):                     # more rows per key than one Arrow batch holds
            s = rnd.choice([48, 72, 108])
            rows.append((run, "/corpus/scenes/b00/00000000.png", None, 0, rnd.randint(0, 60) * 4,
                         rnd.randint(0, 45) * 4, s, s, round(rnd.uniform(0, 2), 3), "m"))
    hits = spark.createDataFrame(rows, HIT_DDL)
    cols = ["run_id", "image_path", "x1", "y1", "x2", "y2", "score"]
    fused = sorted(tuple(r) for r in boxes.hits_to_detections(hits).select(*cols).collect())
    composed = sorted(tuple(r) for r in boxes.hits_to_detections_composed(hits).select(*cols).collect())
    assert fused == composed
    groups = boxes.group_hits(hits)
    assert groups.groupBy("run_id").count().count() == 2


def test_evaluation_tallies_per_model_and_cutoff(spark, monkeypatch):
    from whisker.operators import detection
    found = spark.createDataFrame([("m", "a", 0, 0, 48, 48, 2.5), ("m", "b", 0, 0, 48, 48, 1.5)],
                                  "model_id string, image_id string, x1 int, y1 int, x2 int, y2 int, score double")
    monkeypatch.setattr(detection, "detect", lambda images, models, *a, **k: found)
    truth = spark.createDataFrame([("a", 1), ("b", 0), ("c", 1)], "image_id string, truth int")
    models = spark.createDataFrame([("m",)], "model_id string")
    got = {r.cutoff: (r.tp, r.fp, r.tn, r.fn)
           for r in detection.evaluate_detection(truth, truth, models).collect()}
    assert got == {0.0: (1, 1, 0, 1), 1.2: (1, 1, 0, 1), 2.3: (1, 0, 1, 1)}


def test_confusion_counts_first_test_line_and_best_run(spark):
    from whisker.sources.labels import parse_label_list
    lines = spark.createDataFrame(
        [("/lists/b00/cat_test.txt", 1, "1 1"), ("/lists/b00/cat_test.txt", 2, "1 -1"),
         ("/lists/b00/cat_test.txt", 3, "2 -1"), ("/lists/b00/cat_test.txt", 4, "3 1"),
         ("/lists/b00/cat_trainval.txt", 1, "4 1")],
        "path string, line_no int, value string")
    dets = spark.createDataFrame(
        [(1, "/corpus/scenes/b00/1.png", 0, 0, 48, 48, 2.0), (2, "/corpus/scenes/b00/1.png", 0, 0, 48, 48, 0.5),
         (1, "/corpus/scenes/b00/2.png", 0, 0, 48, 48, 1.5), (1, "/corpus/scenes/b00/4.png", 0, 0, 48, 48, 9.0)],
        "run_id long, image_path string, x1 int, y1 int, x2 int, y2 int, score double")
    got = {r.cutoff: (r.tp, r.fp, r.tn, r.fn)
           for r in boxes.confusion_at_cutoffs(parse_label_list(lines), dets).collect()}
    assert got == {0.0: (1, 1, 0, 1), 1.2: (1, 1, 0, 1), 2.3: (0, 0, 1, 2)}


def test_approximate_aggregates_within_tolerance(spark):
    import math
    import os
    from conftest import tables_dir
    hits = spark.read.parquet(os.path.join(tables_dir("sf0.1"), "window_hits.parquet"))
    distinct = hits.dropDuplicates()
    weights = {}
    for r in distinct.select("run_id", "weight").collect():
        weights.setdefault(r.run_id, []).append(r.weight)
    for r in boxes.hit_score_quantiles(hits).collect():
        ws = sorted(weights[r.run_id])
        n = len(ws)
        assert r.n == n
        for q, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, w in enumerate(ws) if w == value]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)
    exact = {r.model_path: r.n for r in hits.groupBy("model_path").agg(F.countDistinct("image_path").alias("n")).collect()}
    exact_null = hits.filter(F.col("model_path").isNull()).select("image_path").distinct().count()
    for r in boxes.approx_distinct_images(hits).collect():
        want = exact_null if r.model_path is None else exact[r.model_path]
        assert abs(r.n_images - want) <= (2 if want < 100 else 0.05 * want)
