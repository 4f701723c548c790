"""Streams end where a batch over the same rows does, also after a stop and a replay."""

import pytest

from conftest import tables_dir
from whisker.operators import boxes
from whisker.sources.tables import KeyedTable
from whisker.streaming import hit_streams


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def hits(spark):
    return spark.read.parquet(f"{tables_dir('sf0.001')}/window_hits.parquet").cache()


@pytest.mark.parametrize("stream, batch", [
    (hit_streams.hit_summary_stream, hit_streams.summarize_hits),
    (hit_streams.hits_per_hour_stream, lambda rows: hit_streams.count_by_hour(hit_streams.with_hour(rows))),
    (hit_streams.detections_upsert_stream, boxes.hits_to_detections)])
def test_hit_streams_resume_and_count_rows_once(spark, hits, tmp_path, monkeypatch, stream, batch):
    folders = [str(tmp_path / name) for name in ("landing", "table", "checkpoint")]
    first, second = hits.randomSplit([0.5, 0.5], 1)
    first.coalesce(1).write.parquet(folders[0])
    stream(spark, *folders)
    # the second half comes with rows seen before
    second.unionByName(first.limit(20)).coalesce(1).write.mode("append").parquet(folders[0])
    real = KeyedTable.merge

    def stop_after(part):
        def stopping(table, *args, **kwargs):
            found = real(table, *args, **kwargs)
            if table.path.endswith(part):
                raise RuntimeError("stopped")      # a made-up stop before the batch is marked as done
            return found
        return stopping

    for part in ("/rows", "/result"):
        monkeypatch.setattr(KeyedTable, "merge", stop_after(part))
        with pytest.raises(Exception, match="stopped"):
            stream(spark, *folders)
    monkeypatch.undo()
    stream(spark, *folders)
    want = batch(hits)
    assert _rows(KeyedTable(spark, f"{folders[1]}/result").read().select(want.columns)) == _rows(want)


def test_hours_are_utc_in_any_session(spark, hits):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert hit_streams.with_hour(hits).where("unix_seconds(window_start) % 3600 <> 0").count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
