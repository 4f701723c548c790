"""Splits, grids, folds, metrics and fits."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from whisker.functions.columns import unit_draw
from whisker.operators import training as T


def test_unit_draw_reference_value(spark):
    got = spark.range(1).select(unit_draw(42, "0", F.lit("7")).alias("u")).first().u
    assert abs(got - 3510146840 / 2 ** 32) < 1e-15


def test_grid_sizes_and_shared_trajectories(spark):
    wide = T.param_grid(spark, "wide")
    narrow = T.param_grid(spark, "narrow")
    assert wide.count() == 360 and narrow.count() == 48
    first = wide.orderBy("param_id").first()
    assert (first.iterations, first.step, first.reg_param, first.reg_type, first.convergence_tol) == (100, 0.01, 1e-5, "l2", 0.001)
    rows = [(r.param_id, r.iterations, r.step, r.reg_param, r.reg_type, r.convergence_tol) for r in wide.collect()]
    specs, links = T.trajectory_specs(rows, [1])
    assert len(specs) == 50 and len({(l[1], l[2], l[3]) for l in links}) == 200
    nrows = [(r.param_id, r.iterations, r.step, r.reg_param, r.reg_type, r.convergence_tol) for r in narrow.collect()]
    specs, links = T.trajectory_specs(nrows, [1])
    assert len({(l[1], l[2], l[3]) for l in links}) == 27


def _examples(spark, n=60, dim=6, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x = rng.normal(size=dim)
        label = 1.0 if x[0] + x[1] + 0.3 * rng.normal() > 0 else 0.0
        for variant in ("shape", "texture"):
            rows.append((f"/f/{variant}/p", i, variant, f"id{i}", label, [float(v) for v in x]))
    return spark.createDataFrame(rows, "path string, line_no long, variant string, example_id string, "
                                       "label double, features array<double>")


def test_splits_are_disjoint_complete_and_repeatable(spark):
    ex = _examples(spark)
    s = T.split_examples(ex)
    assert s.count() == ex.count() * 10
    per = s.groupBy("path", "line_no", "variant").agg(F.countDistinct("repeat").alias("r"),
                                                      F.count_if(F.col("split") == "test").alias("t"))
    assert per.filter("r != 10 or (t != 0 and t != 10)").count() == 0
    # rows sharing an example_id (here: the same line_no in both variants)
    same_id = s.groupBy("line_no", "repeat").agg(F.countDistinct("split").alias("k"))
    assert same_id.filter("k > 1").count() == 0
    assert sorted(s.collect()) == sorted(T.split_examples(ex.repartition(7)).collect())


def test_shortlist_fold_is_not_a_running_minimum(spark):
    trials = spark.createDataFrame([("v", i, 1, 10, 1, e) for i, e in enumerate([0.100, 0.105, 0.112, 0.130, 0.050])],
                                   "variant string, param_id int, repeat int, n long, errors long, error double")
    kept = [r.kept for r in T.shortlist_params(trials).orderBy("param_id").collect()]
    assert kept == [True, True, True, False, True]


def test_select_best_records_strict_improvements(spark):
    short = spark.createDataFrame([("v", i, 0.0, True) for i in range(4)],
                                  "variant string, param_id int, mean_error double, kept boolean")
    hold = spark.createDataFrame([("v", i, e) for i, e in enumerate([0.10, 0.10, 0.08, 0.09])],
                                 "variant string, param_id int, holdout_error double")
    got = [(r.param_id, r.winner) for r in T.select_best_params(short, hold).orderBy("param_id").collect()]
    assert got == [(0, False), (2, True)]


def test_ranking_metrics_worked_case(spark):
    preds = spark.createDataFrame([("m", s, lab) for s, lab in [(0.9, 1.0), (0.8, 0.0), (0.7, 1.0), (0.1, 0.0)]],
                                  "model_id string, margin double, label double")
    r = T.ranking_metrics(preds).first()
    assert abs(r.roc_auc - 0.75) < 1e-12 and abs(r.pr_auc - 0.791667) < 1e-6


def test_ranking_metrics_against_brute_force(spark):
    rng = np.random.default_rng(2)
    margins = np.round(rng.normal(size=300), 1)          # many ties
    labels = (rng.random(300) < 0.4).astype(float)
    preds = spark.createDataFrame([("m", float(m), float(lab)) for m, lab in zip(margins, labels)],
                                  "model_id string, margin double, label double")
    got = T.ranking_metrics(preds, partitions=5).first()
    P, N = labels.sum(), (1 - labels).sum()
    roc, pr, prev = 0.0, 0.0, (0.0, 0.0, None)
    for t in sorted(set(margins), reverse=True):
        sel = margins >= t
        tp, fp = labels[sel].sum(), (1 - labels[sel]).sum()
        prec = tp / (tp + fp)
        roc += (fp - prev[1]) / N * (tp + prev[0]) / P / 2
        pr += (tp - prev[0]) / P * (prec + (prec if prev[2] is None else prev[2])) / 2
        prev = (tp, fp, prec)
    assert abs(got.roc_auc - roc) < 1e-12 and abs(got.pr_auc - pr) < 1e-12


def _plain_fit(X, y, iterations, step, lam, tol):
    """The written recurrence, one fit and one iteration at a time."""
    w = np.zeros(X.shape[1])
    for t in range(1, iterations + 1):
        eta = step / np.sqrt(t)
        inside = y * (X @ w) < 1
        new = (1 - eta * lam) * w + eta * (X[inside] * y[inside, None]).sum(axis=0) / len(y)
        stop = t >= 2 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1)
        w = new
        if stop:
            break
    return t, w


@pytest.mark.parametrize("dim", [5, 60])       # fewer and more features than rows
def test_fits_equal_a_plain_loop(spark, dim):
    ex = T.with_split_flags(_examples(spark, n=40, dim=dim)).cache()
    params = [(0, 30, 0.5, 0.01, "l2", 1e-4), (1, 30, 1.0, 0.0, None, 1e-3)]
    specs, _ = T.trajectory_specs(params, [1, T.HOLDOUT_FIT, T.FULL_FIT])
    fits = T.with_errors(T.fit_specs(T.fit_sample(ex), {"shape": specs, "texture": specs}), ex).collect()
    assert len(fits) == 2 * 2 * 3
    rows = ex.filter("variant = 'shape'").orderBy("path", "line_no").collect()
    X, labels = np.array([r.features for r in rows]), np.array([r.label for r in rows])
    flags = np.array([r.is_test for r in rows]), np.array([r.val_mask for r in rows])
    for r in fits:
        learn, judge = T.dataset_masks(*flags, r.dataset)
        _, _, step, reg, kind, tol = params[r.traj_id]
        t, w = _plain_fit(X[learn], 2 * labels[learn] - 1, 30, step, reg if kind else 0.0, tol)
        assert r.iterations_run == t and np.allclose(r.weights, w, atol=1e-12)
        assert (r.eval_n, r.eval_errors) == (judge.sum(), ((X[judge] @ w > 0) != labels[judge]).sum())


def test_every_fitting_task_has_a_partition_to_itself(spark, monkeypatch):
    monkeypatch.setattr(T, "FITS_PER_TASK", 1)
    ex = T.with_split_flags(_examples(spark, n=8, dim=3))
    specs, _ = T.trajectory_specs([(0, 2, 0.5, 0.01, "l2", 1e-4)], list(range(1, 11)))
    fits = T.fit_specs(T.fit_sample(ex), {"shape": specs, "texture": specs})
    places = [r[0] for r in fits.select(F.spark_partition_id()).collect()]
    assert len(places) == len(set(places)) == 20


def test_fits_learn_from_all_rows_unless_told_otherwise(spark):
    rows = spark.range(20_010).selectExpr("'p' AS path", "id AS line_no", "'shape' AS variant")
    assert T.fit_sample(rows).count() == 20_010


def test_fits_learn_from_a_bounded_sample_and_are_judged_on_all_rows(spark):
    ex = T.with_split_flags(_examples(spark, n=90, dim=3))
    picked = T.fit_sample(ex, 20)
    assert {r["variant"]: r["count"] for r in picked.groupBy("variant").count().collect()} == {"shape": 20, "texture": 20}
    assert sorted(picked.select("path", "line_no").collect()) == \
        sorted(T.fit_sample(ex.repartition(5), 20).select("path", "line_no").collect())
    specs, _ = T.trajectory_specs([(0, 5, 0.5, 0.01, "l2", 1e-4)], [T.FULL_FIT])
    fit = T.with_errors(T.fit_specs(picked, {"shape": specs}), ex).first()
    assert fit.eval_n == 90


def test_train_svm_two_row_example(spark):
    ex = spark.createDataFrame([("p", 1, "shape", "a", 1.0, [1.0, 0.0]), ("p", 2, "shape", "b", 0.0, [0.0, 1.0])],
                               "path string, line_no long, variant string, example_id string, label double, "
                               "features array<double>")
    got = T.train_svm(ex, {"shape": (2, 1.0, 0.1, "l2", 1e-12)}).first()
    assert got.iterations_run == 2 and abs(got.weights[0] - 0.818198) < 1e-6


def test_predictions_margin_zero_is_class_zero(spark):
    ex = spark.createDataFrame([("p", 1, "shape", "a", 0.0, [1.0, -1.0])],
                               "path string, line_no long, variant string, example_id string, label double, "
                               "features array<double>")
    models = spark.createDataFrame([("m", "shape", [1.0, 1.0], 0.0)],
                                   "model_id string, variant string, weights array<double>, intercept double")
    r = T.predict_margins(ex, models).first()
    assert r.margin == 0.0 and r.prediction == 0.0


def test_margins_and_error_rates_of_known_models(spark):
    rows = [("p", 1, "shape", 1.0, [2.0, 1.0]), ("p", 2, "shape", 1.0, [1.0, 3.0]), ("p", 3, "shape", 0.0, [0.0, 1.0]),
            ("p", 4, "shape", 0.0, [4.0, 1.0]), ("p", 5, "shape", 1.0, [1.0]), ("p", 6, "shape", 0.0, [None, 1.0]),
            ("p", 7, "shape", 0.0, None), ("p", 8, "texture", 1.0, [1.0, 1.0]), ("p", 9, None, 1.0, [1.0, 1.0])]
    ex = spark.createDataFrame(rows, "path string, line_no long, variant string, label double, features array<double>")
    models = spark.createDataFrame([("difference", "shape", [1.0, -1.0], 0.0), ("always", "shape", [0.0, 0.0], 1.0), ("none", "edges", [1.0, 1.0], 0.0)],
                                   "model_id string, variant string, weights array<double>, intercept double")
    predictions = T.predict_margins(ex, models)
    got = {(r.model_id, r.line_no): r.margin for r in predictions.collect()}
    assert [got["difference", n] for n in range(1, 8)] == [1.0, -2.0, -1.0, 3.0, None, None, None]
    assert [got["always", n] for n in range(1, 8)] == [1.0, 1.0, 1.0, 1.0, None, None, None]
    assert len(got) == 14
    rates = {r.model_id: (r.n, r.errors, r.error) for r in T.error_rates(predictions.where("line_no <= 4")).collect()}
    assert rates == {"difference": (4, 2, 0.5), "always": (4, 2, 0.5)}
    spark.conf.set("whisker.broadcast.limit", "0")
    try:
        joined = {(r.model_id, r.line_no): r.margin for r in T.predict_margins(ex, models).collect()}
    finally:
        spark.conf.unset("whisker.broadcast.limit")
    assert joined == got


def test_pipeline_stages_fit_and_score(spark):
    from whisker.plans.ml import SvmGridSearch
    ex = _examples(spark, n=50, dim=4)
    model = SvmGridSearch(grid="preset").fit(ex)
    scored = model.transform(ex)
    assert scored.count() == ex.count()
    accuracy = scored.filter(F.col("prediction") == F.col("label")).count() / ex.count()
    assert accuracy > 0.7


def test_salted_model_join_equals_broadcast(spark):
    ex = _examples(spark, n=20, dim=3)
    models = spark.createDataFrame([("m1", "shape", [1.0, 0.0, 0.0], 0.0), ("m2", "texture", [0.0, 1.0, 0.0], 0.5)],
                                   "model_id string, variant string, weights array<double>, intercept double")
    want = sorted(tuple(r) for r in T.predict_margins(ex, models).collect())
    spark.conf.set("whisker.broadcast.limit", "0")
    try:
        got = sorted(tuple(r) for r in T.predict_margins(ex, models).collect())
    finally:
        spark.conf.unset("whisker.broadcast.limit")
    assert got == want


def test_search_resumes_from_saved_chunks(spark, tmp_path, monkeypatch):
    ex = _examples(spark, n=30, dim=3)
    params = spark.createDataFrame(
        [(i, 5, 0.25 * (i + 1), 0.01, 1.0, None, "l2", False, True, 1e-4) for i in range(5)], T.PARAMS_SCHEMA)
    state = str(tmp_path / "search")
    real = T.fit_specs
    calls, turn = [], itertools.count(1)

    def stopping(*args, **kwargs):
        if next(turn) == 3:
            raise RuntimeError("stopped")      # a made-up stop of one chunk
        return real(*args, **kwargs)

    monkeypatch.setattr(T, "fit_specs", stopping)
    with pytest.raises(RuntimeError):
        T.run_search_fits(ex, params, state_dir=state)
    monkeypatch.setattr(T, "fit_specs", lambda *a, **k: (calls.append(1), real(*a, **k))[1])
    fits, links = T.run_search_fits(ex, params, state_dir=state)
    assert len(calls) == 1     # only the unfinished chunk is fitted again
    fresh, _ = T.run_search_fits(ex, params)
    cols = ["variant", "traj_id", "dataset", "cap", "tol", "iterations_run", "eval_n", "eval_errors"]
    assert sorted(tuple(r) for r in fits.select(*cols).collect()) == \
        sorted(tuple(r) for r in fresh.select(*cols).collect())
