"""Streams over logs of several files: out of order, with copies that come much later, and restarted half way."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from shoplens.plans import behavior, logins, streams
from shoplens.sources.schemas import LOGS
from shoplens.streaming.follow import arrival_marks

from .helpers import diff, duck_rows, spark_rows
from .test_streams import CASES

PARTS = 4


def _deliver(src_dir, dst_dir, parts) -> None:
    """Write the given slices of each log; the last slice gets copies of the first one's rows.

    File times run against the order of ``seq``.
    """
    for name in LOGS:
        table = pq.read_table(f"{src_dir}/{name}.parquet")
        os.makedirs(f"{dst_dir}/{name}.parquet", exist_ok=True)
        for i in parts:
            rows = table.slice(table.num_rows * i // PARTS, table.num_rows * (i + 1) // PARTS - table.num_rows * i // PARTS)
            if i == PARTS - 1 and name != "ad_click_log":  # clicks are numbered as they come, which the SQL doesn't state
                rows = pa.concat_tables([rows, table.slice(0, 40)])
            path = f"{dst_dir}/{name}.parquet/part-{i:04d}.parquet"
            pq.write_table(rows, path)
            os.utime(path, (1.7e9 - i * 10, 1.7e9 - i * 10))


@pytest.fixture(scope="module")
def delivered(sf_dir, tmp_path_factory):
    """Two folders of input, first half and all, and DuckDB views of the latter."""
    import duckdb
    half, full = (str(tmp_path_factory.mktemp(name)) for name in ("half", "full"))
    _deliver(sf_dir, half, [0, 2])
    _deliver(sf_dir, full, range(PARTS))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LOGS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{full}/{name}.parquet/*.parquet')")
    return half, full, con


@pytest.mark.parametrize(("job", "sql"), [case for case in CASES if "click" not in case[0].__name__],
                         ids=lambda x: getattr(x, "__name__", ""))
def test_restarted_stream_equals_sql(spark, sf_dir, delivered, tmp_path, job, sql):
    half, _, con = delivered
    data = str(tmp_path / "data")
    _deliver(sf_dir, data, [0, 2])
    first = job(spark, data, root=str(tmp_path / "root")).count()
    _deliver(sf_dir, str(tmp_path / "more"), [1, 3])
    for name in LOGS:
        for part in ("part-0001.parquet", "part-0003.parquet"):
            os.rename(tmp_path / "more" / f"{name}.parquet" / part, tmp_path / "data" / f"{name}.parquet" / part)
    got, want = spark_rows(job(spark, data, root=str(tmp_path / "root"))), duck_rows(con, sql)
    assert first > 0 and got == want, diff(got, want)


def test_item_counts_and_changelog_over_slices(spark, delivered, tmp_path):
    _, full, _ = delivered
    want = spark_rows(behavior.sliding_item_counts(spark, full).select("window_end", "item_id", "cnt"))
    assert spark_rows(streams.item_counts_upsert(spark, full)) == want
    board = Counter()
    for r in sorted(streams.hot_items_changelog(spark, full).collect(), key=lambda r: (r.batch_id, r.is_add)):
        board[tuple(r)[2:]] += 1 if r.is_add else -1
        assert board[tuple(r)[2:]] >= 0
    final = {tuple(r) for r in behavior.hot_items(spark, full).select("window_end", "rank", "item_id", "cnt").collect()}
    assert {row for row, n in board.items() if n} == final


def _write_parts(folder, log, rows, parts) -> None:
    """Append files of made-up rows, modified one second after another."""
    os.makedirs(folder / f"{log}.parquet", exist_ok=True)
    for part in parts:
        path = folder / f"{log}.parquet" / f"{part}.parquet"
        columns = map(list, zip(*rows[part]))
        pq.write_table(pa.table(list(columns), schema=to_arrow_schema(LOGS[log])), path)
        os.utime(path, (1.7e9 + part, 1.7e9 + part))


def test_changelog_takes_many_slices_at_once(spark, tmp_path):
    """The changes of each of 12 files, by the plain rule, from two batches."""
    rng = random.Random(4)
    views = [[(1, int(rng.paretovariate(0.7)) % 60, 1, "pv", 1_715_000_000 + 600 * part + rng.randrange(-4000, 4000), part * 150 + i)
              for i in range(150)] for part in range(12)]
    got = None
    for parts in (range(7), range(7, 12)):
        _write_parts(tmp_path, "user_behavior", views, parts)
        got = spark_rows(streams.hot_items_changelog(spark, str(tmp_path), root=str(tmp_path / "root")))

    counts, before, want = defaultdict(Counter), {}, Counter()
    for part, rows in enumerate(views):
        for _, item, _, _, at, _ in rows:
            for n in range(1, 13):
                counts[(at // 300 + n) * 300][item] += 1
        for window, items in counts.items():
            top = sorted(items.items(), key=lambda x: (-x[1], x[0]))[:5]
            now = {(dt.datetime.fromtimestamp(window, dt.timezone.utc).replace(tzinfo=None), rank, *row) for rank, row in enumerate(top, 1)}
            old = before.get(window, set())
            want.update([(part, False, *row) for row in old - now] + [(part, True, *row) for row in now - old])
            before[window] = now
    assert got == want, diff(got, want)
    assert sorted(path.name for path in (tmp_path / "root" / "user_behavior").glob("batch=*")) == ["batch=0", "batch=1"]


def test_revisions_end_in_the_final_ranking(spark, delivered, tmp_path):
    _, full, _ = delivered
    rows = streams.hot_pages_revisions(spark, full, files_per_trigger=2).collect()
    last = {}
    for r in rows:
        last[r.window_end] = max(last.get(r.window_end, 0), r.revision)
    got = {tuple(r)[:4] for r in rows if r.revision == last[r.window_end]}
    final = {tuple(r) for r in streams.hot_pages(spark, full).collect()}
    assert got <= final and len({r[0] for r in final} - set(last)) <= 12 + 120
    assert max(last.values()) > 0


def test_revisions_judge_many_slices_at_once_in_any_order(spark, tmp_path):
    """The revisions of each of 8 files of made-up lines, by the plain rule, from two batches. Later files take counted lines out."""
    rng = random.Random(8)
    requests = [(1_715_000_000 + 4 * seq + rng.randrange(-400, 400), f"/{rng.randrange(9)}", seq) for seq in range(320)]
    rng.shuffle(requests)
    files = [requests[part * 40:part * 40 + 40] for part in range(8)]
    utc = lambda t: dt.datetime.fromtimestamp(t, dt.timezone.utc).replace(tzinfo=None)
    lines = [[(f"10.0.0.1 7 - {utc(t):%d/%m/%Y:%H:%M:%S} +0000 GET {url}", seq) for t, url, seq in rows] for rows in files]
    got = None
    for parts in (range(5), range(5, 8)):
        _write_parts(tmp_path, "access_log", lines, parts)
        got = spark_rows(streams.hot_pages_revisions(spark, str(tmp_path), root=str(tmp_path / "root")))

    before, totals, shrunk, want, so_far = {}, Counter(), False, Counter(), []
    for part, rows in enumerate(files):
        so_far = sorted(so_far + rows, key=lambda row: row[2])
        counts, newest = defaultdict(Counter), None
        for t, url, _ in so_far:
            for end in range((t // 5 + 1) * 5, (t // 5 + 121) * 5, 5):
                if newest is None or end > newest - 120:
                    counts[end][url] += 1
            newest = max(t, newest or t)
        for end, urls in counts.items():
            if end <= newest - 60:
                top = sorted(urls.items(), key=lambda x: (-x[1], x[0]))[:5]
                now = {(utc(end), rank, *row) for rank, row in enumerate(top, 1)}
                if now - before.get(end, set()):
                    want.update((*row, part) for row in now)
                shrunk |= urls.total() < totals[end]
                before[end], totals[end] = now, urls.total()
    assert shrunk and got == want, diff(got, want)
    assert len(list((tmp_path / "root" / "access_log").glob("batch=*"))) == 2


def test_revisions_of_files_in_order_read_only_open_windows(spark, sf_dir, tmp_path):
    """After each of four files, the same revisions as from the whole history; old lines need not be there any more."""
    table = pq.read_table(f"{sf_dir}/access_log.parquet").sort_by("seq")
    table, size = table.slice(0, 4 * (table.num_rows // 4)), table.num_rows // 4
    data, root = tmp_path / "data", tmp_path / "root"
    os.makedirs(data / "access_log.parquet")
    for part in range(4):
        path = data / "access_log.parquet" / f"{part}.parquet"
        pq.write_table(table.slice(part * size, size), path)
        os.utime(path, (1.7e9 + part, 1.7e9 + part))
        if part == 2:
            streams.hot_pages_revisions(spark, str(data), root=str(root), in_order=True)
            # What closed long ago is never opened again.
            for old in (root / "rows-access_log" / "batch=0").rglob("*.parquet"):
                old.write_bytes(b"unreadable")
                old.with_name(f".{old.name}.crc").unlink(missing_ok=True)
    got = spark_rows(streams.hot_pages_revisions(spark, str(data), root=str(root), in_order=True))
    want = spark_rows(streams.hot_pages_revisions(spark, str(data)))
    assert got == want and len({row[-1] for row in got}) == 4, diff(got, want)


def test_revisions_in_order_without_input(spark, tmp_path):
    os.makedirs(tmp_path / "access_log.parquet")
    assert streams.hot_pages_revisions(spark, str(tmp_path), in_order=True).count() == 0


def test_long_failure_streak_over_files(spark, tmp_path):
    """A user who fails every second for four hours, delivered in four files."""
    os.makedirs(tmp_path / "login_log.parquet")
    rows = [(7, "10.0.0.1", "fail", 1_715_000_000 + i, i) for i in range(14_400)]
    columns = LOGS["login_log"].fieldNames()
    for part in range(4):
        values = zip(*rows[part * 3600:(part + 1) * 3600])
        pq.write_table(pa.table(dict(zip(columns, map(list, values)))), tmp_path / "login_log.parquet" / f"{part}.parquet")
    got = spark_rows(streams.login_fail_bursts_stream(spark, str(tmp_path)))
    assert got == spark_rows(logins.login_fail_bursts(spark, str(tmp_path))) and sum(got.values()) > 4000


def test_marks_over_many_blocks(spark):
    times = [(i * 7919) % 1000 + i for i in range(500)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)] + [(3, times[3])], "seq long, t long")
    for r in arrival_marks(rows, "t", block=5).collect():
        assert r.m == max(times[:r.seq], default=None)


def test_unreadable_input_is_an_error_and_no_input_is_empty(spark, tmp_path):
    os.makedirs(tmp_path / "login_log.parquet")
    assert streams.login_fail_pairs_stream(spark, str(tmp_path)).count() == 0
    (tmp_path / "login_log.parquet" / "bad.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception, match="bad.parquet|not a Parquet"):
        streams.login_fail_pairs_stream(spark, str(tmp_path)).count()
