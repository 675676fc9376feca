"""Streams resume without loss or repeats; merges are idempotent; sketches stay in bounds."""

import duckdb
import pyarrow.parquet as pq
import pytest

from conftest import rows_of
from feedrank.operators import approx, support
from feedrank.sources.listens import plays, read_listens
from feedrank.streaming import charts
from feedrank.streaming import counts as stream_counts
from feedrank.streaming import listens as stream_listens


def _chunks(data_root, folder, parts=4, first=None):
    """Write the first ``first`` (default all) of ``parts`` slices of the odd log into ``folder``."""
    table = pq.read_table(f"{data_root}/odd/listens.parquet")
    size = -(-table.num_rows // parts)
    folder.mkdir(parents=True, exist_ok=True)
    for i in range(parts if first is None else first):
        path = folder / f"part-{i}.parquet"
        if not path.exists():
            pq.write_table(table.slice(i * size, size), path)
    return table


def test_ingest_resumes_exactly_once(spark, data_root, tmp_path):
    source = tmp_path / "incoming"
    paths = stream_listens.IngestPaths(str(tmp_path / "clean"), str(tmp_path / "quarantine"), str(tmp_path / "ckpt"))
    _chunks(data_root, source, first=2)
    stream_listens.ingest_listens(spark, str(source), paths, max_files_per_trigger=1)
    table = _chunks(data_root, source)
    stream_listens.ingest_listens(spark, str(source), paths, max_files_per_trigger=1)
    stream_listens.ingest_listens(spark, str(source), paths)
    df = table.to_pandas()
    keyed = df["user_id"].notna() & df["recording_msid"].notna()
    clean = stream_listens.read_clean(spark, paths)
    assert clean.count() == int(keyed.sum())
    expected = sorted(zip(df[keyed]["user_id"].astype("int64"), df[keyed]["recording_msid"]))
    assert sorted((r["user_id"], r["item_id"]) for r in clean.select("user_id", "item_id").collect()) == expected
    assert stream_listens.read_quarantine(spark, paths).count() == int((~keyed).sum())


def test_a_batch_stored_again_replaces_itself(spark, data_root, tmp_path):
    root = str(tmp_path / "counts")
    assert stream_counts.read_counts(spark, root).count() == 0
    first, second = (plays(read_listens(spark, f"{data_root}/odd/{name}.parquet")) for name in ("listens", "listens_test"))
    for batch, rows in (("1", first), ("2", second), ("2", second), ("1", first)):
        stream_counts.store_batch(support.play_counts(rows), root, batch)
    assert rows_of(stream_counts.read_counts(spark, root).collect()) == rows_of(support.play_counts(first.unionByName(second)).collect())


def test_streamed_counts_equal_batch_counts(spark, data_root, tmp_path):
    _chunks(data_root, tmp_path / "src", parts=3, first=2)
    source = str(tmp_path / "src")
    stream_counts.stream_play_counts(spark, source, str(tmp_path / "t"), str(tmp_path / "c"), max_files_per_trigger=1)
    _chunks(data_root, tmp_path / "src", parts=3)
    stream_counts.stream_play_counts(spark, source, str(tmp_path / "t"), str(tmp_path / "c"))
    got = stream_counts.read_counts(spark, str(tmp_path / "t"))
    expected = support.play_counts(plays(read_listens(spark, source)))
    assert rows_of(got.collect()) == rows_of(expected.collect())
    items = stream_counts.item_listeners(got)
    exp_items = support.play_counts(plays(read_listens(spark, source))).groupBy("item_id").count()
    assert items.count() == exp_items.count()


def _charts(con, path):
    con.execute(f"CREATE OR REPLACE VIEW listens AS SELECT * FROM read_parquet('{path}')")
    return rows_of_any(con.sql(charts.WEEKLY_CHARTS_SQL).fetchall())


def rows_of_any(rows):
    return sorted(map(tuple, rows), key=repr)


def test_charts_are_corrected_by_late_plays_and_replays(spark, data_root, tmp_path):
    """The log arrives shuffled, so every part holds plays of weeks that have a chart already."""
    source, root = tmp_path / "src", str(tmp_path / "charts")
    source.mkdir()
    con = duckdb.connect()
    log = f"read_parquet('{data_root}/sf0.001/listens.parquet')"
    for part in range(3):
        con.execute(f"COPY (SELECT * FROM {log} WHERE hash(listened_at, recording_msid) % 3 = {part}) TO '{source}/{part}.parquet'")
        if part != 1:  # the second part is consumed together with the third, after a restart
            charts.stream_weekly_charts(spark, str(source), root, str(tmp_path / "c"), max_files_per_trigger=1)
            assert rows_of_any(charts.read_charts(spark, root).collect()) == _charts(con, f"{source}/*.parquet")
    # a batch that is replayed after a stop replaces what it wrote, and an empty one changes nothing
    last = read_listens(spark, f"{source}/2.parquet")
    charts.add_batch(last.limit(0), f"{root}-new", "1")
    charts.add_batch(last, f"{root}-new", "2")
    charts.add_batch(last, f"{root}-new", "2")
    assert rows_of_any(charts.read_charts(spark, f"{root}-new").collect()) == _charts(con, f"{source}/2.parquet")


def test_sketches_within_bounds(spark, data_root):
    path = f"{data_root}/sf0.01/listens.parquet"
    p = plays(read_listens(spark, path))
    con = duckdb.connect()
    exact = dict((i, (u, n)) for i, u, n in con.sql(
        f"SELECT recording_msid, count(DISTINCT user_id), count(*) FROM read_parquet('{path}') "
        "WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL GROUP BY 1").fetchall())
    rows = approx.approx_item_listeners(p).collect()
    assert {r["item_id"] for r in rows} == set(exact)
    misses = [r for r in rows if abs(r["num_users"] - exact[r["item_id"]][0]) > max(1.0, 0.05 * exact[r["item_id"]][0])]
    assert len(misses) <= 0.05 * len(rows)
    assert all(r["num_plays"] == exact[r["item_id"]][1] for r in rows)
    prof = approx.approx_log_profile(p).first()
    n = sum(v[1] for v in exact.values())
    assert prof["num_interactions"] == n
    assert prof["num_items"] == pytest.approx(len(exact), rel=0.05)
    hh = {r["item_id"]: r for r in approx.heavy_hitters(p).collect()}
    for item, (_, plays_n) in exact.items():
        if plays_n >= 0.01 * n:
            assert item in hh
        if plays_n < 0.009 * n:
            assert item not in hh
        if item in hh:
            assert abs(hh[item]["est_plays"] - plays_n) <= 0.001 * n
