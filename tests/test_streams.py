"""Check that streaming results do not depend on how input is split across runs or on when a run fails."""

import json
import statistics
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import col, struct, to_json

from motorbook.errors import MissingSettingError
from motorbook.operators.messages import parse_messages
from motorbook.operators.pacing import Batches, Pace
from motorbook.queries import rules_sql, streams
from motorbook.queries.rating import premium_output
from motorbook.schemas import CLAIM, FEEDS, POLICY, RISK
from motorbook.sources.store import Store
from motorbook.sources.topics import FolderTopic
from motorbook.sources.warehouse import Warehouse
from motorbook.streaming.claims import (
    CLEAN_CLAIMS,
    BranchWindows,
    CustomerTotals,
    PremiumAlerts,
    consume_claims,
)
from motorbook.streaming.landing import (
    LandingReport,
    write_dead_letters,
    land,
    get_quarantine_path,
    read_dead_letters,
    read_landing_table,
)
from motorbook.streaming.matching import PolicyMatcher, match_claims
from motorbook.streaming.monitoring import count_transfers, find_bursts
from motorbook.streaming.policies import upsert_current_risk, rate_policies
from motorbook.streaming.replay import redrive, replay
from tests.builders import (
    CLAIM_HEADER,
    claim,
    drop_last_checkpoint_commits,
    messages,
    policies,
    policy,
    collect_sorted_rows,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql


class StreamHarness:
    """Policy and claim topics populated incrementally from a warehouse, plus an output location for a job."""

    def __init__(self, warehouse, folder):
        self.spark = warehouse.spark
        self.data = warehouse
        self.output = f"{folder}/output"
        self.topics = {
            feed: FolderTopic(self.spark, f"{folder}/{feed.name}") for feed in FEEDS
        }
        self.store = Store(self.spark, self.output)

    def deliver(self, feed, min_offset, max_offset):
        messages_df = self.data.messages(feed).filter(
            col("msg_offset").between(min_offset, max_offset)
        )
        self.topics[feed].forward(messages_df, f"from{min_offset}")


def landing(harness):
    for feed in FEEDS:
        land(harness.topics[feed], feed, f"{harness.output}/{feed.name}")
    landed_dfs = [
        read_landing_table(harness.spark, f"{harness.output}/{feed.name}", feed).toDF(
            *feed.names
        )
        for feed in FEEDS
    ]
    return zip(landed_dfs, [streams.POLICY_LAND_SQL, streams.CLAIMS_LAND_SQL])


def dead_letters(harness):
    write_dead_letters(harness.topics, harness.output)
    return [
        (
            read_dead_letters(harness.spark, harness.output),
            streams.STREAM_DEAD_LETTERS_SQL,
        )
    ]


def transfer_counts(harness):
    return [
        (
            count_transfers(harness.topics, harness.store),
            streams.STREAM_TRANSFER_COUNTS_SQL,
        )
    ]


def bursts(harness):
    return [
        (find_bursts(harness.topics, harness.store), streams.STREAM_FEED_BURSTS_SQL)
    ]


def rating(harness):
    return [
        (
            rate_policies(harness.topics[POLICY], harness.output),
            streams.STREAM_POLICY_RATING_SQL,
        )
    ]


def current_risk(harness):
    risk_df = upsert_current_risk(
        harness.topics[POLICY], harness.store, harness.data.served(RISK)
    )
    return [(risk_df, streams.STREAM_RISK_UPSERT_SQL)]


def claim_views(harness):
    views = {
        CustomerTotals(harness.data.policies()): streams.STREAM_CLAIM_TOTALS_SQL,
        BranchWindows(): streams.STREAM_BRANCH_WINDOWS_SQL,
        PremiumAlerts(
            premium_output(harness.spark, harness.data.folder)
        ): streams.STREAM_PREMIUM_EXCEEDED_SQL,
    }
    clean_df = consume_claims(harness.topics[CLAIM], harness.store, list(views))
    view_results = [
        (harness.store.read(view.table), sql) for view, sql in views.items()
    ]
    return [(clean_df, streams.STREAM_CLAIMS_CLEAN_SQL), *view_results]


def matching(harness):
    outcomes_df = match_claims(
        harness.topics[POLICY], harness.topics[CLAIM], harness.store
    )
    return [(outcomes_df, streams.STREAM_CLAIMS_AWAIT_POLICY_SQL)]


def run_interrupted(job, warehouse, folder):
    """Run the job three times, alternating the leading topic and simulating a crash before the second run commits."""
    harness = StreamHarness(warehouse, folder)
    harness.deliver(POLICY, -100, 999)
    harness.deliver(CLAIM, -100, 2499)
    job(harness)
    harness.deliver(POLICY, 1000, 3999)
    harness.deliver(CLAIM, 2500, 2999)
    job(harness)
    drop_last_checkpoint_commits(folder)
    harness.deliver(POLICY, 4000, 10**6)
    harness.deliver(CLAIM, 3000, 10**6)
    return [(df.toArrow(), sql) for df, sql in job(harness)]


@pytest.fixture(scope="module")
def interrupted(request, spark, warehouses, tmp_path_factory):
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "interrupted" in item.fixturenames
    ]
    warehouse = Warehouse(spark, warehouses["awkward"])
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(
                run_interrupted, job, warehouse, tmp_path_factory.mktemp(job.__name__)
            )
            for job in jobs
        }


@pytest.mark.parametrize(
    "job",
    [
        claim_views,
        matching,
        landing,
        dead_letters,
        transfer_counts,
        bursts,
        rating,
        current_risk,
    ],
)
def test_output_is_exactly_once_across_restarts(interrupted, warehouses, job):
    for actual, sql in interrupted[job].result():
        assert_matches_sql(actual, warehouses["awkward"], sql)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/topic")


def test_landing_report_counts_only_current_run(spark, topic, tmp_path):
    folder = f"{tmp_path}/landing"
    Path(topic.path).mkdir()
    assert land(topic, CLAIM, folder) == LandingReport(0, 0, 0)
    assert read_landing_table(spark, folder, CLAIM).isEmpty()
    # The invalid payloads are synthetic.
    topic.forward(
        messages(spark, (1, 0, claim("a")), (2, 0, b"{bad"), (3, 0, b'{"note": ""}')),
        "first",
    )
    assert land(topic, CLAIM, folder) == LandingReport(3, 1, 2)
    assert land(topic, CLAIM, folder) == LandingReport(0, 0, 0)
    topic.forward(messages(spark, (4, 0, claim("a"))), "second")
    assert land(topic, CLAIM, folder) == LandingReport(1, 1, 0)

    assert {
        part.read_text().splitlines()[0] for part in Path(folder).rglob("part-*.csv")
    } == {CLAIM_HEADER}
    rejected_df = read_dead_letters(spark, get_quarantine_path(folder))
    assert collect_sorted_rows(rejected_df, "reason", "unknown_keys") == [
        ("not_object", []),
        ("unknown_key", ["note"]),
    ]


@pytest.mark.parametrize(
    ("made_up", "reason"), [(None, "empty"), (b'{"note": ""}', "unknown_key")]
)
def test_strict_mode_fails_entire_batch_on_invalid_message(
    spark, topic, tmp_path, made_up, reason
):
    topic.forward(messages(spark, (1, 0, claim("a")), (2, 0, made_up)), "only")
    with pytest.raises(
        StreamingQueryException, match=f"message 2 can't land: {reason}"
    ):
        land(topic, CLAIM, f"{tmp_path}/landing", strict=True)
    assert read_landing_table(spark, f"{tmp_path}/landing", CLAIM).isEmpty()


def test_consumer_requires_landing_path_and_existing_topic(topic, tmp_path):
    with pytest.raises(MissingSettingError, match="landing"):
        land(topic, CLAIM, "")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        land(topic, CLAIM, f"{tmp_path}/landing")


def test_view_backfills_missed_runs(spark, topic, tmp_path):
    store = Store(spark, f"{tmp_path}/store")
    totals = CustomerTotals(policies(spark, policy(1)))
    for offset, views in enumerate([[], [totals], [], [totals]]):
        topic.forward(messages(spark, (offset, 0, claim(f"C{offset}"))), str(offset))
        consume_claims(topic, store, views)
    assert collect_sorted_rows(store.read(totals.table)) == [(1, 4, 400, 3)]


def test_interrupted_replay_forwards_each_message_exactly_once(spark, topic, tmp_path):
    class FailingTopic(FolderTopic):
        def prepare(self, batches, label=None):
            super().prepare(batches, label)(0)
            raise ConnectionError

    messages_df = messages(
        spark, *[(offset * 3, 0, bytes([offset])) for offset in range(10)]
    )
    topic.forward(messages_df, "backlog")
    with pytest.raises(StreamingQueryException):
        replay(
            topic,
            FailingTopic(spark, f"{tmp_path}/target"),
            f"{tmp_path}/progress",
            Pace(4),
        )
    target = FolderTopic(spark, f"{tmp_path}/target")
    replay(topic, target, f"{tmp_path}/progress", Pace(4))
    assert_rows_equal(target.sent().drop("batch_no"), messages_df)
    assert collect_sorted_rows(target.sent(), "msg_offset", "batch_no") == [
        (offset * 3, offset // 4) for offset in range(10)
    ]


def test_redrive_repairs_and_resends_dead_letters_exactly_once(spark, topic, tmp_path):
    # The corrupt payloads are synthetic.
    corrupt_payloads = [
        b'{"claim_id": "caf\xe9", "branch": "Mumbai"}',
        b'{"claim_id": "", " CLAIM_ID": "b", "note": "x", "note": "y", "Customer_Id": 7}',
        b'{"claim_id": "cut',
        b'{"claim_id": "\xe9"} junk',
        None,
    ]
    message_rows = [
        (offset, 0, payload)
        for offset, payload in enumerate([*corrupt_payloads, claim("sound")])
    ]
    topic.forward(messages(spark, *message_rows), "all")
    land(topic, CLAIM, f"{tmp_path}/landing")
    retry_topic = FolderTopic(spark, f"{tmp_path}/retries")
    redrive(get_quarantine_path(f"{tmp_path}/landing"), CLAIM, retry_topic)
    drop_last_checkpoint_commits(tmp_path)
    redrive(get_quarantine_path(f"{tmp_path}/landing"), CLAIM, retry_topic)
    recovered = collect_sorted_rows(
        parse_messages(retry_topic.sent(), CLAIM),
        "msg_offset",
        "claim_id",
        "customer_id",
        "branch",
    )
    assert recovered == [(0, "café", None, "Mumbai"), (1, "b", 7, None)]


@pytest.mark.parametrize("warehouse", ["medium", "awkward", "empty"])
def test_redrive_recovers_all_rejected_json_objects(spark, warehouses, warehouse):
    folder = warehouses[warehouse]
    expected_branches = {}
    for row in run_sql(
        folder, f"FROM ({streams.STREAM_DEAD_LETTERS_SQL}) WHERE topic = 'claims'"
    ).to_pylist():
        if row["reason"] in ("not_utf8", "unknown_key"):
            record = json.loads(
                row["payload"].decode(
                    "latin-1" if row["reason"] == "not_utf8" else "utf-8"
                )
            )
            branches = [
                value
                for key, value in record.items()
                if key.lower() == "branch" and value
            ]
            expected_branches[row["msg_offset"]] = next(iter(branches), None)
    recovered = dict(
        collect_sorted_rows(
            streams.dead_letter_redrive(spark, folder), "msg_offset", "branch"
        )
    )
    assert list(recovered.values()) == [
        expected_branches[offset] for offset in sorted(expected_branches)
    ]


def test_redrive_to_source_topic_assigns_new_offsets(spark, topic, tmp_path):
    # The payload with an unknown key is synthetic.
    messages(
        spark, (4, 0, b'{"claim_id": "a", "note": ""}'), (9, 5, claim("b"))
    ).write.parquet(topic.path)
    land(topic, CLAIM, f"{tmp_path}/landing")
    redrive(get_quarantine_path(f"{tmp_path}/landing"), CLAIM, topic)
    parsed_df = parse_messages(
        spark.read.parquet(topic.path, recursiveFileLookup=True), CLAIM
    )
    assert collect_sorted_rows(parsed_df, "msg_offset", "claim_id") == [
        (9, "b"),
        (10, "a"),
    ]
    assert land(topic, CLAIM, f"{tmp_path}/landing") == LandingReport(1, 1, 0)


def test_replay_to_stateless_topic_resumes_after_last_sent_batch(
    spark, topic, tmp_path
):
    topic.forward(
        messages(spark, *[(offset, 0, b"") for offset in range(6)]), "backlog"
    )
    publish_batch = Mock(side_effect=[None, ConnectionError, None, None])
    target = Mock(**{"prepare.return_value": publish_batch})
    with pytest.raises(StreamingQueryException):
        replay(topic, target, f"{tmp_path}/progress", Pace(2))
    replay(topic, target, f"{tmp_path}/progress", Pace(2))
    assert [call.args for call in publish_batch.call_args_list] == [
        (0,),
        (1,),
        (1,),
        (2,),
    ]


def test_batch_limits_preserve_results_with_offsets_interleaved_across_files(
    spark, warehouses, tmp_path
):
    warehouse = Warehouse(spark, warehouses["awkward"])
    store = Store(spark, f"{tmp_path}/store")
    warehouse.messages(CLAIM).repartition(3).write.parquet(f"{tmp_path}/mixed")
    topic = FolderTopic(
        spark,
        f"{tmp_path}/mixed",
        {"maxFilesPerTrigger": "1", "maxOffsetsPerTrigger": "500"},
    )
    views = {
        CustomerTotals(warehouse.policies()): streams.STREAM_CLAIM_TOTALS_SQL,
        BranchWindows(): streams.STREAM_BRANCH_WINDOWS_SQL,
        PremiumAlerts(
            premium_output(spark, warehouse.folder)
        ): streams.STREAM_PREMIUM_EXCEEDED_SQL,
    }
    failing_view = Mock(
        table=CLEAN_CLAIMS, **{"update.side_effect": [None, ConnectionError]}
    )
    with pytest.raises(StreamingQueryException):
        consume_claims(topic, store, [failing_view, *views, PolicyMatcher()])
    assert store.read(CLEAN_CLAIMS).count() == 500

    results = {
        streams.STREAM_CLAIMS_CLEAN_SQL: consume_claims(
            topic, store, [*views, PolicyMatcher()]
        )
    }
    results[streams.STREAM_CLAIMS_AWAIT_POLICY_SQL] = match_claims(
        warehouse.topic(POLICY), topic, store
    )
    for sql, df in (
        results | {sql: store.read(view.table) for view, sql in views.items()}
    ).items():
        assert_matches_sql(df, warehouse.folder, sql)
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                store.read(CLEAN_CLAIMS).groupBy("batch_no").count()
            )
        )
        == 500
    )


def test_out_of_order_offset_fails_run(spark, topic, tmp_path):
    store = Store(spark, f"{tmp_path}/store")
    topic.forward(messages(spark, (5, 0, claim("a"))), "first")
    consume_claims(topic, store)
    topic.forward(
        messages(spark, (3, 0, claim("a", amount=7)), (8, 0, claim("b"))), "second"
    )
    with pytest.raises(
        StreamingQueryException, match="message 3 arrived after message 5"
    ):
        consume_claims(topic, store)
    assert collect_sorted_rows(store.read(CLEAN_CLAIMS), "claim_id", "msg_offset") == [
        ("a", 5)
    ]


def test_live_transfer_respects_rate_limit_and_stops_on_idle_timeout(spark, warehouses):
    folder = warehouses["medium"]
    batches = sorted(streams.policy_live_transfer(spark, folder).collect())
    records_sql = rules_sql.cast_columns_sql(
        rules_sql.records(POLICY), POLICY, "file_name, line_no"
    )
    amounts = run_sql(folder, f"{records_sql} ORDER BY file_name, line_no")[
        "annual_premium"
    ].to_pylist()
    chunks = [amounts[start : start + 1000] for start in range(0, len(amounts), 1000)]
    expected = [
        (batch_no, len(chunk), sum(filter(None, chunk)), len(amounts))
        for batch_no, chunk in enumerate(chunks)
    ]
    assert [tuple(batch[:4]) for batch in batches] == expected
    intervals_ms = [
        later.sent_ms - earlier.sent_ms for earlier, later in pairwise(batches)
    ]
    assert min(intervals_ms) >= 100 and statistics.median(intervals_ms) < 1000
    assert batches[1].sent_ms >= batches[0].taken_ms
    assert all(
        batch.sent_ms <= batch.taken_ms <= batch.stopped_ms - 10_000
        for batch in batches
    )


def send_paced(topic, payloads_df, rate_limit):
    batches = Batches(payloads_df, ["id"], rate_limit)
    publish_batch = topic.prepare(batches)
    for batch_no in rate_limit.turns(batches.numbers):
        publish_batch(batch_no)


def make_numbered_payloads(spark, start, end):
    return spark.range(start, end, numPartitions=2).withColumn(
        "payload", to_json(struct("id")).cast("binary")
    )


def test_polling_topic_with_many_batches_runs_no_spark_jobs(
    spark, topic, tmp_path, configure
):
    # Keep sorted partitions smaller than a batch, so that every batch has rows from several tasks.
    configure("spark.sql.shuffle.partitions", 80)
    configure("spark.sql.files.maxPartitionBytes", "1m")
    send_paced(topic, make_numbered_payloads(spark, 0, 400), Pace(10))
    query = topic.stream().writeStream.start(
        format="noop", checkpointLocation=f"{tmp_path}/progress"
    )

    def poll_and_count_jobs():
        query.processAllAvailable()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
        )

    try:
        assert poll_and_count_jobs() == poll_and_count_jobs() == poll_and_count_jobs()
    finally:
        query.stop()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 400
    stored_rows = sorted(topic.sent().collect(), key=lambda message: message.batch_no)
    assert [(message.batch_no, message.msg_offset) for message in stored_rows] == [
        (n // 10, n) for n in range(400)
    ]


def test_single_file_and_multi_file_batches_are_read_together(
    spark, tmp_path, configure
):
    warehouse = Warehouse(spark, f"{tmp_path}/batch_no=7")
    topic = warehouse.topic(POLICY)
    messages(spark, (0, 0, policy(0))).write.parquet(topic.path)
    send_paced(topic, make_numbered_payloads(spark, 1, 6), Pace(3))
    topic.send(make_numbered_payloads(spark, 6, 10))
    configure("spark.sql.files.maxRecordsPerFile", 2)
    send_paced(topic, make_numbered_payloads(spark, 10, 16), Pace(5))
    assert collect_sorted_rows(topic.sent().groupBy("batch_no").count()) == [
        (0, 3),
        (1, 2),
        (2, 4),
        (3, 5),
        (4, 1),
    ]
    assert warehouse.messages(POLICY).count() == 16
    land(topic, POLICY, f"{tmp_path}/landing")
    landed_df = read_landing_table(spark, f"{tmp_path}/landing", POLICY)
    assert sorted(int(key) for (key,) in collect_sorted_rows(landed_df, "id")) == list(
        range(16)
    )
