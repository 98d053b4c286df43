"""Check that streaming results are independent of batching, restarts and replays."""

import re
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from glyphmeans.plans.inputs import load_given_model
from glyphmeans.sources.folders import Folder
from glyphmeans.sources.tables import read_table
from glyphmeans.streaming import feed_sql, ingest, learning, monitoring, upsert
from glyphmeans.streaming.feed import SnapshotTable, read_scans
from tests import brute_force, made_up
from tests.checking import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    record_calls,
    enforce_pack_size_limit,
    collect_to_pandas,
    crash_after_calls,
)


class FakeScanFeed:
    """A test feed that writes synthetic scans to a data directory one file at a time."""

    def __init__(self, folder: Path):
        tables = made_up.make_edge_case_tables()
        self.scans = tables.pop("digit_scans")
        self.data_dir = made_up.write_tables(folder, files=1, **tables)
        self._landing = folder / "digit_scans.parquet"

    def deliver(self, scans: list[tuple]) -> None:
        name = f"{len(list(self._landing.iterdir()))}.parquet"
        made_up.write_parquet_file(self._landing / name, "digit_scans", scans)


@pytest.fixture
def feed(tmp_path):
    return FakeScanFeed(tmp_path / "data")


def delete_last_commit(output: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(output) / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (monitoring.stream_assign, feed_sql.SCAN_CLUSTERS),
        (monitoring.stream_class_profile, feed_sql.SCANS_BY_LABEL),
        (monitoring.stream_daily_drift, feed_sql.DAILY_DRIFT),
        (upsert.stream_upsert_points, feed_sql.LATEST_IMAGES),
    ],
    ids=["assign", "profile", "drift", "upsert"],
)
def test_batch_replay_after_restart_is_idempotent(spark, feed, output, job, statement):
    feed.deliver(feed.scans[1::2])
    job(spark, feed.data_dir, output)
    delete_last_commit(output)
    feed.deliver(feed.scans[::2] + feed.scans[1:20:2])
    assert_matches_sql(job(spark, feed.data_dir, output), statement, feed.data_dir)


def test_compaction_keeps_latest_scan_per_image(spark, feed, output):
    for batch in (
        feed.scans[::3],
        feed.scans[1::3],
        feed.scans[2::3] + feed.scans[::3],
    ):
        feed.deliver(batch)
    folder = Folder(spark, output)
    upsert.create_table(read_table(spark, feed.data_dir, "digits_train"), folder)
    scans = read_scans(spark, feed.data_dir, files_per_batch=1)
    upsert.start_upsert_stream(scans, folder, change_share=0).awaitTermination()

    assert (folder / "base").partitions("batch") == ["-1", "2", "3"]
    images = upsert.read_images(folder)
    result = images.select("image_id", "scan_id", "label", "ink", "moment")
    assert_matches_sql(result, feed_sql.LATEST_IMAGES, feed.data_dir)
    rows = collect_to_pandas(images)
    assert np.stack(rows.features) @ np.arange(784) == pytest.approx(
        rows.moment.to_numpy()
    )


def test_small_batches_are_appended_without_compaction(
    spark, feed, output, monkeypatch
):
    for scan in feed.scans[:6]:
        feed.deliver([scan])
    folder = Folder(spark, output)
    upsert.create_table(read_table(spark, feed.data_dir, "digits_train"), folder)
    writes = record_calls(monkeypatch, Folder, "write_once")
    scans = read_scans(spark, feed.data_dir, files_per_batch=1)
    query = upsert.start_upsert_stream(scans, folder)
    query.awaitTermination()

    assert ["/changes/" in table.path for table, _ in writes] == [True] * 7
    plan = query._jsq.explainInternal(False)
    assert "FileScan" in plan and not re.search("Sort|Exchange", plan)


def test_retention_deletes_only_snapshots_from_current_run(spark, output, monkeypatch):
    monkeypatch.setattr("glyphmeans.streaming.feed.SNAPSHOTS_KEPT", 1)
    SnapshotTable(Folder(spark, output)).publish(0, spark.range(1))
    restarted = SnapshotTable(Folder(spark, output))
    for batch_id in range(3):
        restarted.publish(batch_id, spark.range(1))
    assert restarted.ids() == [0, 2]


def compute_expected_daily_centres(data_dir: str) -> pd.DataFrame:
    scans = brute_force.read(data_dir, "digit_scans").drop_duplicates("scan_id")
    scans = brute_force.filter_valid_rows(scans)
    cluster_ids, initial_centres = brute_force.load_given_centres(data_dir, "ten")[10]
    centres, seen, clusters, rows = initial_centres, np.empty((0, 784)), np.empty(0), []
    for day, day_scans in scans.groupby(scans.received_at.dt.date):
        vectors = np.stack(day_scans.features)
        day_clusters, _ = brute_force.nearest(vectors, centres)
        seen, clusters = np.vstack([seen, vectors]), np.concatenate(
            [clusters, day_clusters]
        )
        centres = brute_force.update_centres(seen, clusters, initial_centres)
        rows += [
            (
                day,
                cluster_id,
                sum(day_clusters == i),
                sum(clusters == i),
                centres[i].sum(),
            )
            for i, cluster_id in enumerate(cluster_ids)
        ]
    return pd.DataFrame(rows, columns=["day", "cluster", "n", "n_total", "ink"])


def test_streaming_kmeans_updates_centres_daily(spark, small_dir):
    result = collect_to_pandas(learning.stream_kmeans_update(spark, small_dir))
    assert_same_rows(result, compute_expected_daily_centres(small_dir))


def test_limits_arrow_batch_size_for_large_scan_file(untuned_spark, feed, monkeypatch):
    _, image_id, label, _, *rest = feed.scans[0]
    feed.deliver(
        [
            (i, image_id, label, made_up.make_separable_image(i), *rest)
            for i in range(3000)
        ]
    )
    enforce_pack_size_limit(monkeypatch, 9 << 20)
    result = collect_to_pandas(
        learning.stream_kmeans_update(untuned_spark, feed.data_dir)
    )
    assert_same_rows(result, compute_expected_daily_centres(feed.data_dir))


def test_training_resumes_after_crash_between_days(spark, feed, output, monkeypatch):
    feed.deliver(feed.scans)
    expected = compute_expected_daily_centres(feed.data_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_calls(patch, learning, "measure", calls=2)
        learning.stream_kmeans_update(spark, feed.data_dir, output)
    crash_after_calls(
        monkeypatch, learning, "measure", calls=expected.day.nunique() - 2
    )
    assert_same_rows(
        collect_to_pandas(learning.stream_kmeans_update(spark, feed.data_dir, output)),
        expected,
    )


def test_backlog_of_multi_day_files_takes_one_pass_per_day(
    spark, feed, output, monkeypatch
):
    for offset in range(3):
        feed.deliver(feed.scans[offset::3])
    folder = Folder(spark, output)
    model = load_given_model(spark, feed.data_dir, "ten", 10)
    scans = read_scans(spark, feed.data_dir, files_per_batch=1)
    passes = record_calls(monkeypatch, learning, "measure")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_calls(patch, learning, "measure", calls=1)
        learning.start_training_stream(scans, model, folder)
    learning.start_training_stream(scans, model, folder)

    result = collect_to_pandas(learning.read_daily_centres(folder))
    expected = compute_expected_daily_centres(feed.data_dir)
    assert_same_rows(
        result.assign(ink=result.centre.map(sum))[expected.columns], expected
    )
    assert len(passes) == expected.day.nunique()


def test_training_is_independent_of_arrival_order(spark, feed, output):
    second_day = (made_up.FIRST_DAY + timedelta(days=1)).date()
    late_scans = [scan for scan in feed.scans if scan[-1].date() == second_day][::2]
    feed.deliver([scan for scan in feed.scans if scan not in late_scans])
    folder = Folder(spark, output)
    model = load_given_model(spark, feed.data_dir, "ten", 10)
    query = learning.start_training_stream(
        read_scans(spark, feed.data_dir), model, folder, "1 second"
    )
    try:
        query.processAllAvailable()
        feed.deliver(late_scans)
        query.processAllAvailable()
    finally:
        query.stop()
    result = collect_to_pandas(learning.read_daily_centres(folder))
    expected = compute_expected_daily_centres(feed.data_dir)
    assert_same_rows(
        result.assign(ink=result.centre.map(sum))[expected.columns], expected
    )


def test_text_files_are_ingested_exactly_once(spark, tmp_path, output):
    landing = tmp_path / "landing"

    def write_landing_file(path: str, *lines: str) -> None:
        (landing / path).parent.mkdir(parents=True, exist_ok=True)
        (landing / path).write_text("\n".join(lines))

    write_landing_file("train/1.txt", "7 1:2 784:3", "7 1:2 784:3", "# a note", "0")
    assert ingest.ingest_text_files(spark, str(landing), output).count() == 2
    delete_last_commit(output)
    write_landing_file("train/2.txt", "7.0 5:0.5\r", "", *made_up.MALFORMED_LINES)
    write_landing_file("split=late%2Ftest/1.txt", "1 2:9")
    counts = ingest.ingest_text_files(spark, str(landing), output, files_per_batch=1)
    assert sorted(counts.collect()) == [
        ("late/test", 1, 1, 9.0),
        ("train", -1, len(made_up.MALFORMED_LINES), None),
        ("train", 0, 1, 0.0),
        ("train", 7, 3, 10.5),
    ]

    folder = Folder(spark, output)
    assert sorted(ingest.read_ingested(folder).collect()) == [
        (0, made_up.make_image(), "train"),
        (1, made_up.make_image(p1=9), "late/test"),
        (7, made_up.make_image(p4=0.5), "train"),
        (7, made_up.make_image(p0=2, p783=3), "train"),
        (7, made_up.make_image(p0=2, p783=3), "train"),
    ]
    quarantined = ingest.read_quarantine(folder).select("line", "reason").collect()
    assert sorted(quarantined) == sorted(made_up.MALFORMED_LINES.items())
