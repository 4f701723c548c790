"""Cutoffs and changes of detectors against plain versions."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from whisker.operators import monitoring

HITS = "run_id long, image_path string, model_path string"
FOUND = "run_id long, image_path string, x1 int, y1 int, x2 int, y2 int, score double"


def test_cutoffs_equal_trying_every_candidate(spark):
    # Made up: two models' runs over scenes with scores that often tie.
    rng = np.random.default_rng(4)
    names = [f"n{i}" for i in range(120)]
    labels = [(f"/lists/b00/{'cat_trainval' if i % 3 else 'cat_test'}.txt", i, n, f"{n}.png", int(rng.random() < 0.5)) for i, n in enumerate(names)]
    labels += [("/lists/b00/cat_trainval.txt", 900, "n1", "n1.png", 1 - labels[1][4]), ("/lists/b00/cat_trainval.txt", 901, "n9", "n9.png", None)]
    hits, found = [], []
    for run, model in ((1, "a"), (2, "a"), (3, "b"), (4, None)):
        for n in rng.permutation(names)[:80]:
            path = f"/corpus/scenes/b01/{n}.png"
            hits += [(run, path, model)] * 2 + [(run, path, None)]
            if rng.random() < 0.7:
                found.append((run, path, 0, 0, 9, 9, float(np.round(rng.random() * 2, 1))))
    hits.append((3, "/corpus/faces/b01/n2.png", "b"))
    got = monitoring.calibrate_cutoffs(
        spark.createDataFrame(hits, HITS), spark.createDataFrame(found, FOUND),
        spark.createDataFrame(labels, "path string, line_no int, name string, image_file string, label int")).collect()

    truth = {}
    for path, line, name, file, label in sorted(labels, key=lambda r: (r[0], r[1])):
        if label is not None:
            truth.setdefault((path[-9:], file), label)
    models = {1: "a", 2: "a", 3: "b"}
    scores = defaultdict(dict)
    for run, path, _ in hits:
        if run in models and "/scenes/" in path:
            scores[models[run]].setdefault(path.split("/")[-1], None)
    for run, path, *_, score in found:
        if run in models:
            file = path.split("/")[-1]
            scores[models[run]][file] = max(score, scores[models[run]][file] or 0.0)
    assert {r.model_path for r in got} == {"a", "b"}
    for r in got:
        lists = {kind: [(s, truth[kind, f]) for f, s in scores[r.model_path].items() if (kind, f) in truth] for kind in ("inval.txt", "_test.txt")}
        lists = {k[-9:]: v for k, v in lists.items()}

        def accuracy(cutoff, kind):
            return np.mean([(s is not None and s >= cutoff) == (t == 1) for s, t in lists[kind]])

        candidates = sorted({0.0, *(s for s, _ in lists["inval.txt"] if s is not None)})
        best = max(candidates, key=lambda c: (round(accuracy(c, "inval.txt"), 12), -c))
        assert (r.cutoff, r.n_train, r.n_test) == (best, len(lists["inval.txt"]), len(lists["_test.txt"]))
        assert np.isclose(r.train_accuracy, accuracy(best, "inval.txt")) and np.isclose(r.test_accuracy, accuracy(best, "_test.txt"))


def test_changes_between_runs(spark):
    hits = [(run, image, "m") for run, image in [(1, "i"), (3, "i"), (3, "i"), (7, "i"), (9, "i"), (12, "i"), (3, "j"), (4, "k"), (5, "k")]]
    found = [(1, "i", 0, 0, 10, 10, 1.0), (3, "i", 5, 0, 15, 10, 1.5), (9, "i", 0, 0, 4, 4, 0.5), (12, "i", 10, 10, 12, 12, 0.25)]
    late = spark.createDataFrame(hits[::-1], HITS).repartition(3)
    got = {(r.run_id, r.image_path): tuple(r)[2:] for r in monitoring.detection_changes(late, spark.createDataFrame(found, FOUND)).collect()}
    assert got == {(3, "i"): (1, "both", 50 / 150, 0.5), (7, "i"): (3, "lost", None, None), (9, "i"): (7, "gained", None, None),
                   (12, "i"): (9, "both", 0.0, -0.25), (5, "k"): (4, "neither", None, None)}
    assert monitoring.detection_changes(late.filter(F.lit(False)), spark.createDataFrame(found, FOUND)).count() == 0
