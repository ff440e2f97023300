"""Tests for line numbering, publishing and promotion of uploaded files on disk."""

import json
import os
import time
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from motorbook.errors import MissingSettingError
from motorbook.operators.pacing import FEED_RATE_LIMIT, Pace
from motorbook.plans.intake import read_uploads
from motorbook.plans.publishing import publish
from motorbook.schemas import CLAIM, POLICY
from motorbook.sources.store import Store
from motorbook.sources.topics import FolderTopic, KafkaTopic
from motorbook.sources.upload_files import UploadFolder
from motorbook.sources.zones import VERDICTS, Zones
from motorbook.streaming.promotion import promote, build_promotion_report
from tests.builders import (
    CLAIM_HEADER,
    NEW_YEAR,
    POLICY_HEADER,
    counting_jobs,
    drop_last_checkpoint_commits,
    collect_sorted_rows,
    table,
    write_lines,
)

RECORD = "C1,1,10.50,2024-01-01,Approved,Chennai"


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/topic")


def read_published_records(topic):
    return [
        json.loads(payload)
        for _, payload in collect_sorted_rows(topic.sent(), "msg_offset", "payload")
    ]


def test_preserves_line_numbers_across_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    files = {
        "big 100%+.csv": [f"line {i}" for i in range(700)],
        "north/small.csv": ["x", "", "y"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / "in box" / name, *lines, ending="\r\n")
    expected = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    assert (
        collect_sorted_rows(UploadFolder(spark, f"{tmp_path}/in box").lines())
        == expected
    )


def test_rejected_file_is_reported_without_blocking_valid_files(
    spark, tmp_path, caplog
):
    write_lines(tmp_path / "good.csv", f"\ufeff{CLAIM_HEADER}", RECORD)
    write_lines(tmp_path / "bad.csv", CLAIM_HEADER.replace("branch", "Branch"), RECORD)
    store = Store(spark, f"{tmp_path}/_store")
    accepted_df = read_uploads(UploadFolder(spark, str(tmp_path)).lines(), CLAIM, store)
    assert collect_sorted_rows(store.read(VERDICTS)) == [
        ("claims", "bad.csv", False, ["branch"], ["Branch"])
    ]
    assert collect_sorted_rows(accepted_df, "file_name", "line_no", "claim_id") == [
        ("good.csv", 2, "C1")
    ]
    assert (
        "bad.csv: missing columns ['branch'], unknown columns ['Branch']" in caplog.text
    )


def test_publishes_raw_records_using_each_branch_file_header(topic, tmp_path):
    north_path = write_lines(
        tmp_path / "north/claims.csv", "claim_id,note", 'C1," a ""b"", c"', "C1", "  "
    )
    south_path = write_lines(
        tmp_path / "south/claims.csv", "branch,branch", "Mumbai,Mumbai,surplus"
    )
    assert publish([north_path, south_path], CLAIM, topic) == 3
    assert sorted(read_published_records(topic), key=str) == [
        {"branch": "Mumbai"},
        {"claim_id": "C1", "note": ' a "b", c'},
        {"claim_id": "C1", "note": ""},
    ]
    with pytest.raises(MissingSettingError, match="location 2"):
        publish([north_path, None], CLAIM, topic)


def test_multiline_publish_preserves_quoted_line_breaks(topic, tmp_path):
    csv_path = write_lines(
        tmp_path / "noted.csv",
        "id,a.note",
        '1," two',
        '""lines"""',
        "2,",
        "3",
        ending="\r\n",
    )
    assert publish([csv_path], POLICY, topic, Pace(2), multiline=True) == 3
    assert [
        record["a.note"].splitlines() for record in read_published_records(topic)
    ] == [[" two", '"lines"'], [], []]


@pytest.mark.parametrize("pace", [None, Pace(5)])
def test_header_only_file_publishes_no_records(topic, tmp_path, pace):
    assert (
        publish(
            [write_lines(tmp_path / "none.csv", POLICY_HEADER)], POLICY, topic, pace
        )
        == 0
    )
    assert read_published_records(topic) == []


def test_rate_limited_publish_preserves_order_and_batch_size(topic, tmp_path):
    csv_path = write_lines(tmp_path / "policies.csv", "id", *map(str, range(25)))
    assert publish([csv_path], POLICY, topic, Pace(10)) == 25
    assert read_published_records(topic) == [{"id": str(key)} for key in range(25)]
    assert collect_sorted_rows(topic.sent().groupBy("batch_no").count()) == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]


def test_rate_limit_enforces_interval_between_batches():
    start_times = [time.monotonic() for _ in Pace(1, seconds=0.5).turns(range(3))]
    assert start_times[2] - start_times[0] >= 1


def test_rate_limit_and_job_count_are_independent_of_backlog_size(spark, tmp_path):
    job_counts = set()
    for num_batches in (3, 30):
        csv_path = write_lines(
            tmp_path / f"{num_batches}.csv", "id", *map(str, range(num_batches * 1000))
        )
        topic = FolderTopic(spark, f"{tmp_path}/topic{num_batches}")
        start_time = time.monotonic()
        with counting_jobs(spark) as jobs:
            publish([csv_path], POLICY, topic, FEED_RATE_LIMIT)
        assert time.monotonic() - start_time >= 0.1 * (num_batches - 1)
        assert collect_sorted_rows(topic.sent().groupBy("batch_no").count()) == [
            (i, 1000) for i in range(num_batches)
        ]
        job_counts.add(len(jobs))
    assert len(job_counts) == 1


def test_unthrottled_publish_skips_materialization_and_keeps_repeated_headers(
    topic, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    monkeypatch.setattr("motorbook.sources.upload_files.materialize", None)
    values = [*map(str, range(400)), "id", "#x", " y "]
    assert (
        publish(
            [write_lines(tmp_path / "p.csv", "\ufeffid", *values, ending="\r\n")],
            POLICY,
            topic,
        )
        == 403
    )
    assert sorted(record["id"] for record in read_published_records(topic)) == sorted(
        values
    )


def test_kafka_source_reads_from_earliest_with_unique_offsets(spark, monkeypatch):
    records = [
        (partition, offset, NEW_YEAR, bytes([offset, partition]))
        for offset in (0, 1)
        for partition in (0, 1)
    ]
    load = Mock(
        return_value=table(
            spark,
            records,
            "partition int, offset bigint, timestamp timestamp, value binary",
        )
    )
    monkeypatch.setattr(DataStreamReader, "load", load)
    messages_df = KafkaTopic(
        spark, "servers", "policy", {"maxOffsetsPerTrigger": "5"}
    ).stream()
    assert list(
        dict(collect_sorted_rows(messages_df, "msg_offset", "payload")).values()
    ) == [record[-1] for record in records]
    assert load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "servers",
        "subscribe": "policy",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }


def test_kafka_publish_writes_values_without_keys_and_returns_count(
    spark, tmp_path, monkeypatch
):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_calls.append((writer._df, options)),
    )
    csv_path = write_lines(tmp_path / "policies.csv", "id", "1", "2")
    assert publish([csv_path], POLICY, KafkaTopic(spark, "servers", "policy")) == 2
    ((written_df, options),) = save_calls
    assert (written_df.columns, options["format"], options["topic"]) == (
        ["value"],
        "kafka",
        "policy",
    )
    assert collect_sorted_rows(written_df) == [(b'{"id":"1"}',), (b'{"id":"2"}',)]


def names(directory):
    return sorted(path.name for path in Path(directory).glob("*.csv"))


def test_promotion_processes_each_file_exactly_once_after_failures(
    spark, tmp_path, monkeypatch
):
    zones = Zones(str(tmp_path))
    assert promote(spark, zones, CLAIM) == 0
    write_lines(f"{zones.raw(CLAIM)}/a.csv", CLAIM_HEADER, RECORD, RECORD)
    write_lines(f"{zones.raw(CLAIM)}/b.csv", "claim_id", "C2")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(UploadFolder, "move", None)
        promote(spark, zones, CLAIM)
    assert names(zones.raw(CLAIM)) == ["a.csv", "b.csv"]

    drop_last_checkpoint_commits(tmp_path)
    write_lines(f"{zones.raw(CLAIM)}/c.csv", CLAIM_HEADER, RECORD)
    assert promote(spark, zones, CLAIM) == 3
    assert promote(spark, zones, CLAIM) == 0
    files_per_zone = [
        names(zone_path(CLAIM))
        for zone_path in (zones.raw, zones.archive, zones.rejected)
    ]
    assert files_per_zone == [[], ["a.csv", "c.csv"], ["b.csv"]]
    assert collect_sorted_rows(
        build_promotion_report(spark, zones, CLAIM).drop("feed")
    ) == [
        ("a.csv", "processed", 2, 21),
        ("b.csv", "rejected", 0, 0),
        ("c.csv", "processed", 1, 10.5),
    ]


def test_promotion_accepts_old_mtime_and_logs_reused_file_name(spark, tmp_path, caplog):
    zones = Zones(str(tmp_path))
    write_lines(f"{zones.raw(CLAIM)}/new.csv", CLAIM_HEADER, RECORD)
    promote(spark, zones, CLAIM)
    os.utime(
        write_lines(f"{zones.raw(CLAIM)}/old.csv", CLAIM_HEADER, RECORD), (10**9, 10**9)
    )
    write_lines(f"{zones.raw(CLAIM)}/new.csv", CLAIM_HEADER)
    assert promote(spark, zones, CLAIM) == 1
    assert caplog.text.count("entries stay in") == 1


@pytest.mark.parametrize("on_executors", [True, False])
def test_move_preserves_subdirectories_and_part_files_without_overwriting(
    spark, tmp_path, monkeypatch, on_executors
):
    if not on_executors:
        monkeypatch.setattr(
            "motorbook.sources.moving._renaming_system", lambda uri: None
        )
    part_files = [f"file_name=big.parts/{i}.csv" for i in (1, 2)]
    for name in [
        "raw/north/a 100%.csv",
        "raw/taken.csv",
        "archive/taken.csv",
        *(f"raw/{part}" for part in part_files),
    ]:
        write_lines(tmp_path / name, name)
    results = [
        ("north/a 100%.csv", True),
        ("taken.csv", True),
        ("big", False),
        ("gone.csv", True),
    ]
    results = table(spark, results, "file_name string, accepted boolean")
    assert (
        UploadFolder(spark, f"{tmp_path}/raw").move(
            results, f"{tmp_path}/archive", f"{tmp_path}/aside"
        )
        == 2
    )
    assert {
        str(path.relative_to(tmp_path)): path.read_text().strip()
        for path in tmp_path.rglob("*.csv")
    } == {
        "archive/north/a 100%.csv": "raw/north/a 100%.csv",
        "archive/taken.csv": "archive/taken.csv",
        "raw/taken.csv": "raw/taken.csv",
        **{f"aside/{part}": f"raw/{part}" for part in part_files},
    }
