"""Streams that go on: every run adds final results only, and none is repeated or changed later."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoplens.plans import streams
from shoplens.sources.schemas import LOGS
from shoplens.streaming import closing

from .conftest import duck_for
from .helpers import diff, duck_rows, spark_rows
from .test_streams import CASES

PARTS = 4
#: Streams that report final results while the input goes on.
ONGOING = [case for case in CASES if "click" not in case[0].__name__]


@pytest.fixture(scope="module")
def ordered(sf_dir, tmp_path_factory):
    """All logs in the order of ``seq``, in parts and whole."""
    folder = tmp_path_factory.mktemp("ordered")
    for name in LOGS:
        table = pq.read_table(f"{sf_dir}/{name}.parquet").sort_by("seq")
        pq.write_table(table, folder / f"{name}.parquet")
        seqs = table["seq"].to_numpy()
        for part in range(PARTS):  # copies stay together
            start, end = (seqs.searchsorted(seqs[-1] * i // PARTS, "right") if i else 0 for i in (part, part + 1))
            os.makedirs(folder / f"part-{part}", exist_ok=True)
            pq.write_table(table.slice(start, end - start), folder / f"part-{part}" / f"{name}.parquet")
    return folder


def deliver(ordered, data, part, more=None):
    for name in LOGS:
        os.makedirs(data / f"{name}.parquet", exist_ok=True)
        rows = pq.read_table(ordered / f"part-{part}" / f"{name}.parquet")
        rows = pa.concat_tables([rows, pq.read_table(ordered / "part-0" / f"{name}.parquet").slice(0, more)]) if more else rows
        pq.write_table(rows, data / f"{name}.parquet" / f"{part}.parquet")


def known_at_verdict(job, rows: Counter) -> Counter:
    """A create that follows a pay may come after the verdict on it, so its time isn't compared."""
    if job is not streams.order_status_stream:
        return rows
    return Counter({row if row[1] != "pay_without_create" else (*row[:2], None, row[3]): n for row, n in rows.items()})


@pytest.mark.parametrize(("job", "sql"), ONGOING, ids=[job.__name__ for job, _ in ONGOING])
def test_every_result_is_final(spark, ordered, tmp_path, job, sql):
    want, before, sizes = known_at_verdict(job, duck_rows(duck_for(str(ordered)), sql)), Counter(), []
    run = lambda: known_at_verdict(job, spark_rows(job(spark, str(tmp_path / "data"), root=str(tmp_path / "root"), ended=False)))
    for part in range(PARTS):
        deliver(ordered, tmp_path / "data", part, more=50 if part == PARTS - 1 else None)  # the last file repeats very old rows
        got = run()
        assert all(got[row] == n for row, n in before.items()), "a final result was changed"
        assert all(want[row] == n for row, n in got.items()), diff(got, want)
        before = got
        sizes.append(len(got))
    assert sizes == sorted(set(sizes)) and sizes[0] > 0 and sizes[-1] > 0.9 * len(want)
    assert run() == before


def test_only_open_hours_are_read(spark, ordered, tmp_path):
    """The second run lists the files of the hours that are still open, not those of the days before."""
    root, feed, listed = str(tmp_path / "root"), closing.Feed("user_behavior"), []
    for part in range(PARTS):
        deliver(ordered, tmp_path / "data", part)
        slices = closing.take_new(spark, str(tmp_path / "data"), root, feed)
        since = sorted(slices.values())[-2] - 3600 if part else None
        rows = closing.open_rows(spark, root, feed, slices, since)
        listed.append((rows.count(), rows.agg({"epoch_s": "min"}).first()[0]))
        assert since is None or listed[-1][1] >= since - 3600
    assert max(n for n, _ in listed[1:]) < 1.2 * listed[0][0]


def test_no_input_has_no_results(spark, tmp_path):
    os.makedirs(tmp_path / "login_log.parquet")
    assert streams.login_fail_pairs_stream(spark, str(tmp_path), root=str(tmp_path / "root"), ended=False).count() == 0


def test_quota_counters_go_on_over_slices_and_days(spark, tmp_path):
    """A user clicks one ad 70 times a file, over three days; each day's quota is counted over all its files."""
    day0, rows = 1_715_000_000 // 86400 * 86400, []
    columns = LOGS["ad_click_log"].fieldNames()
    for part in range(6):  # two files a day, and some late clicks of the first day in the last file
        times = [day0 + part // 2 * 86400 + i for i in range(70)] + [day0 + i for i in range(5)] * (part == 5)
        rows.append([(1, 2, "p", None, t, 1000 * part + i) for i, t in enumerate(times)])
    os.makedirs(tmp_path / "ad_click_log.parquet")
    passed, warned = Counter(), Counter()
    for part, new in enumerate(rows):
        table = pa.Table.from_pylist([dict(zip(columns, row)) for row in new], pa.schema(
            [(name, pa.string() if name in ("province", "city") else pa.int64()) for name in columns]))
        pq.write_table(table, tmp_path / "ad_click_log.parquet" / f"{part}.parquet")
        now = spark_rows(streams.click_quota_stream(spark, str(tmp_path), root=str(tmp_path / "passed")))
        assert passed <= now
        passed, warned = now, spark_rows(streams.click_blacklist_stream(spark, str(tmp_path), root=str(tmp_path / "warned")))
    assert Counter(row[6].isoformat() for row in passed) == {f"{day:%Y-%m-%d}": 100 for day in {row[6] for row in passed}} and len(passed) == 300
    assert sorted(row[7] for row in passed) == sorted([*range(1, 101)] * 3)
    assert sorted(row[4] for row in warned) == [1030, 3030, 5030]
