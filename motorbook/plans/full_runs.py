"""End-to-end pipelines from uploaded files or topics to the serving tables, in one Spark application."""

from __future__ import annotations

import threading
import zlib
from collections.abc import Sequence
from dataclasses import asdict
from decimal import Decimal
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from motorbook.files import Files
from motorbook.functions.columns import coalesce_zero
from motorbook.functions.rating import STANDARD_TARIFF, Tariff
from motorbook.operators.claims import CLAIM_ORDER, clean_claims, with_source_rank
from motorbook.operators.conform import drop_incomplete, parse_fields
from motorbook.operators.policies import deduplicate_policies
from motorbook.operators.uploads import DELIVERY_ORDER, filter_accepted_rows
from motorbook.plans.jobs import write_claim_totals, write_premiums, write_risk_scores
from motorbook.plans.loading import load_result
from motorbook.plans.run_log import Counts, Run, RunLog, RunOptions
from motorbook.schemas import (
    CLAIM,
    CLAIM_TOTAL,
    FEEDS,
    POLICY,
    PREMIUM,
    RESULTS,
    RISK,
    TableSchema,
)
from motorbook.scratch import materialize
from motorbook.session import map_concurrently
from motorbook.sources.serving import LoadReport, ServingStore
from motorbook.sources.store import Store
from motorbook.sources.topics import Topic
from motorbook.sources.upload_files import UploadFolder
from motorbook.sources.zones import VALIDATION, Zones, records_table
from motorbook.streaming.landing import land, read_landing_table

UPLOAD_RUNS = "uploads"
TOPIC_RUNS = "topics"

_EMPTY_LOAD_REPORT = LoadReport(0, Decimal(0), 0, Decimal(0))


def run_from_uploads(
    zones: Zones,
    serving: ServingStore,
    tariff: Tariff = STANDARD_TARIFF,
    options: RunOptions = RunOptions(),
) -> dict[str, LoadReport]:
    """Validate the files in the raw zone, compute and load the three results, and archive the files.

    Deduplication keeps the first row delivered per key. The first stage snapshots the input, so a
    restart resumes the same run even if files have since moved or new ones have arrived.
    If no file is accepted, the results and serving tables are left unchanged.
    """
    with RunLog(serving.spark, zones.status(UPLOAD_RUNS)).run(options) as run:
        staging_store = Store(serving.spark, zones.run(run.id))
        validation_counts = run.stage("validate", _validate, zones, staging_store)
        run.stage("set_aside", _move_uploads, zones, staging_store, run.id, False)
        if validation_counts["files"] == validation_counts["rejected_files"]:
            run.record("jobs", "skipped", message="nothing to do: no file was accepted")
            return {result.name: _EMPTY_LOAD_REPORT for result in RESULTS}
        policies, claims = (
            filter_accepted_rows(staging_store.read(records_table(feed)))
            for feed in FEEDS
        )
        _compute_results(
            run, zones, tariff, policies, claims, DELIVERY_ORDER, DELIVERY_ORDER
        )
        reports = _load(run, zones, serving)
        run.stage("archive", _move_uploads, zones, staging_store, run.id, True)
    return reports


def run_from_topics(
    policy_topic: Topic,
    claims_topic: Topic,
    zones: Zones,
    serving: ServingStore,
    tariff: Tariff = STANDARD_TARIFF,
    options: RunOptions = RunOptions(),
) -> dict[str, LoadReport]:
    """Drain both topics into raw CSV, run the three jobs on all landed rows, and load the results.

    Every stage is idempotent, so after an interruption a new run starts from the beginning. The
    jobs are skipped if the last run succeeded on the same landed data and tariff.
    """
    spark = serving.spark
    topics = {POLICY: policy_topic, CLAIM: claims_topic}

    def drain_topic(feed: TableSchema) -> Counts:
        return asdict(land(topics[feed], feed, zones.landed(feed)))

    def fingerprint_inputs() -> Counts:
        landed_bytes = {
            f"{feed.name}_bytes": Files(spark).size(zones.landed(feed))
            for feed in FEEDS
        }
        return {**landed_bytes, "tariff_checksum": zlib.crc32(repr(tariff).encode())}

    run_log = RunLog(spark, zones.status(TOPIC_RUNS))
    last_success = run_log.last_success()
    with run_log.run(options, resume=False) as run:
        map_concurrently(
            spark, FEEDS, lambda feed: run.stage(f"land_{feed.name}", drain_topic, feed)
        )
        inputs_unchanged = run.stage("inputs", fingerprint_inputs) == (
            last_success and last_success.outcome("inputs")
        )
        if inputs_unchanged and all(
            Files(spark).exists(zones.result(result)) for result in RESULTS
        ):
            run.record(
                "jobs",
                "skipped",
                message=f"nothing to do: {last_success.id} covered the same data",
            )
        else:
            policies, claims = (
                parse_fields(read_landing_table(spark, zones.landed(feed), feed), feed)
                for feed in FEEDS
            )
            _compute_results(
                run,
                zones,
                tariff,
                policies,
                with_source_rank(claims),
                POLICY.value_names,
                CLAIM_ORDER,
            )
        reports = _load(run, zones, serving)
    return reports


def _validate(zones: Zones, staging_store: Store) -> Counts:
    spark = staging_store.spark
    with staging_store.change() as txn:

        def ingest_feed(feed: TableSchema) -> None:
            uploads = UploadFolder(spark, zones.raw(feed)).uploads(feed)
            records = txn.replace(records_table(feed), uploads.records())
            txn.append(VALIDATION, uploads.validation(records))

        txn.clear(VALIDATION)
        map_concurrently(
            spark,
            [feed for feed in FEEDS if Files(spark).exists(zones.raw(feed))],
            ingest_feed,
        )
    totals = staging_store.read(VALIDATION).agg(
        count("*").alias("files"),
        count_if(~col("accepted")).alias("rejected_files"),
        *[
            coalesce_zero(F.sum(name)).alias(name)
            for name in ("records", "ragged_records", "incomplete_records")
        ],
    )
    return totals.first().asDict()


def _move_uploads(
    zones: Zones, staging_store: Store, run_id: str, accepted: bool
) -> Counts:
    """Move accepted or rejected files to a per-run folder, so that senders can reuse file names."""
    validation_df = staging_store.read(VALIDATION).filter(col("accepted") == accepted)

    def move_files(feed: TableSchema) -> int:
        target_paths = (
            f"{zones.archive(feed)}/{run_id}",
            f"{zones.rejected(feed)}/{run_id}",
        )
        return UploadFolder(staging_store.spark, zones.raw(feed)).move(
            validation_df.filter(col("feed") == feed.name), *target_paths
        )

    return {"files": sum(map_concurrently(staging_store.spark, FEEDS, move_files))}


def _compute_results(
    run: Run,
    zones: Zones,
    tariff: Tariff,
    policies: DataFrame,
    claims: DataFrame,
    policy_order: Sequence[str],
    claim_order: Sequence[str],
) -> None:
    """Run the three jobs concurrently.

    Deduplication preserves every policy id, so all jobs can share one materialized copy of the policies.
    """
    policies_lock = threading.Lock()
    materialize_once = cache(
        lambda: materialize(
            deduplicate_policies(policies, policy_order).select(*POLICY.required_names)
        )
    )

    def get_deduplicated_policies() -> DataFrame:
        with policies_lock:
            return materialize_once()

    jobs = {
        PREMIUM: lambda output: write_premiums(
            drop_incomplete(get_deduplicated_policies(), POLICY), output, tariff
        ),
        CLAIM_TOTAL: lambda output: write_claim_totals(
            clean_claims(claims, claim_order), get_deduplicated_policies(), output
        ),
        RISK: lambda output: write_risk_scores(
            drop_incomplete(get_deduplicated_policies(), POLICY), output, tariff
        ),
    }

    def run_job(result: TableSchema) -> Counts:
        return jobs[result](zones.result(result)).counts

    map_concurrently(
        policies.sparkSession,
        RESULTS,
        lambda result: run.stage(result.name, run_job, result),
    )


def _load(run: Run, zones: Zones, serving: ServingStore) -> dict[str, LoadReport]:
    def load_table(result: TableSchema) -> Counts:
        return asdict(load_result(serving, result, zones.result(result)))

    return {
        result.name: LoadReport(**run.stage(f"load_{result.name}", load_table, result))
        for result in RESULTS
    }
