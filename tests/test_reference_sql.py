"""Each job with reference SQL agrees with DuckDB running that SQL over the
same tables, compared as unordered rows."""

import math
import os

import duckdb
import pytest

from conftest import tables_dir
from whisker.operators import boxes, corpus
from whisker.sources import corpus as corpus_src
from whisker.sources import examples, labels, landmarks, models
from whisker.sql import reference_sql

JOBS = {
    "list_corpus_files": corpus_src.list_corpus_files_job,
    "scan_image_files": corpus_src.scan_image_files_job,
    "parse_label_list": labels.parse_label_list_job,
    "label_conflicts": labels.label_conflicts_job,
    "parse_landmarks": landmarks.parse_landmarks_job,
    "parse_example_lines": examples.parse_example_lines_job,
    "validate_examples": examples.validate_examples_job,
    "class_balance": examples.class_balance_job,
    "match_labels_to_files": corpus.match_labels_to_files_job,
    "label_list_stats": corpus.label_list_stats_job,
    "curate_scene_corpus": corpus.curate_scene_corpus_job,
    "duplicate_images": corpus.duplicate_images_job,
    "clean_window_hits": boxes.clean_window_hits_job,
    "parse_model_lines": models.parse_model_lines_job,
    "assemble_training_set": corpus.assemble_training_set_job,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, name):
    from whisker.operators import training
    d = tables_dir("sf0.01")
    job = training.split_examples_job if name == "split_examples" else JOBS[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("image_files", "landmark_lines", "label_lines", "example_lines", "model_lines", "window_hits"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(d, table + '.parquet')}')")
    want_rel = con.sql(reference_sql()[name])
    cols = want_rel.columns
    want = sorted((tuple(_norm(v) for v in r) for r in want_rel.fetchall()), key=_key)
    got_df = job(spark, d).select(*cols)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    assert len(got) == len(want)
    assert got == want
