"""Run one of the jobs. Locations are paths or URIs on any file system that Spark can reach."""

from __future__ import annotations

import json
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from motorbook.errors import LayoutError, MissingSettingError
from motorbook.operators.claims import clean_claims
from motorbook.operators.pacing import Pace
from motorbook.plans import full_runs, jobs
from motorbook.plans.intake import validate_uploads
from motorbook.plans.loading import load_results
from motorbook.plans.publishing import publish
from motorbook.plans.renewal import BonusScale, write_renewals
from motorbook.plans.run_log import RunLog, RunOptions
from motorbook.queries.catalog import all_queries
from motorbook.schemas import FEEDS, POLICY, PREMIUM, TableSchema
from motorbook.session import build_session
from motorbook.sources.csv_files import (
    MULTILINE_DIALECT,
    DEFAULT_DIALECT,
    Dialect,
    read_branches,
    read_result,
    read_table,
)
from motorbook.sources.jdbc import JdbcServing
from motorbook.sources.serving import ParquetServing, ServingStore
from motorbook.sources.store import Store
from motorbook.sources.topics import FolderTopic, KafkaTopic, Topic
from motorbook.sources.upload_files import UploadFolder
from motorbook.sources.zones import Zones
from motorbook.streaming.claims import BranchWindows, CustomerTotals, consume_claims
from motorbook.streaming.landing import land, get_quarantine_path
from motorbook.streaming.policies import upsert_current_risk
from motorbook.streaming.promotion import promote
from motorbook.streaming.replay import redrive

PASSWORD_ENV_VAR = "MOTORBOOK_DB_PASSWORD"
MAX_DISPLAY_ROWS = 20

_FEEDS: dict[str, TableSchema] = {feed.name: feed for feed in FEEDS}

_OPTIONS = {
    "feed": {"choices": list(_FEEDS)},
    "locations": {"nargs": "+", "help": "CSV files, or folders of them"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": [full_runs.UPLOAD_RUNS, full_runs.TOPIC_RUNS]},
    "--policies": {"required": True, "help": "the policy CSV file or folder"},
    "--branches": {
        "required": True,
        "nargs": "+",
        "help": "each branch's claims; the first wins a repeated claim",
    },
    "--output": {"required": True, "help": "the result folder"},
    "--multiline": {
        "action": "store_true",
        "help": "quoted values may hold line breaks; files aren't split",
    },
    "--topic": {"required": True, "help": "a folder, or with --kafka a topic name"},
    "--policy-topic": {"required": True},
    "--claims-topic": {"required": True},
    "--kafka": {"metavar": "SERVERS", "help": "the Kafka bootstrap servers"},
    "--topic-option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "an option for Spark's connector, such as maxOffsetsPerTrigger or minPartitions",
    },
    "--batch-messages": {
        "type": int,
        "help": "send in order, at most this many messages per batch",
    },
    "--batch-seconds": {
        "type": float,
        "default": 0.0,
        "help": "the pause between batches",
    },
    "--landing": {"required": True, "help": "the folder of raw CSV"},
    "--until-silent": {
        "type": float,
        "metavar": "SECONDS",
        "help": "go on until no message has come for so long",
    },
    "--years": {
        "required": True,
        "type": int,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "the claim record",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a faulty message instead of quarantining it",
    },
    "--premium": {"required": True, "help": "the premium job's result"},
    "--claims": {"required": True, "help": "the claims job's result"},
    "--risk": {"required": True, "help": "the risk job's result"},
    "--serving": {
        "required": True,
        "help": "a JDBC URL, or a folder for Parquet tables",
    },
    "--user": {
        "help": f"the database user, whose password is read from {PASSWORD_ENV_VAR}"
    },
    "--zones": {
        "required": True,
        "help": "the root of the raw, processed and archive areas",
    },
    "--retries": {
        "type": int,
        "default": RunOptions.retries,
        "help": "further attempts at a failed stage",
    },
    "--store": {
        "required": True,
        "help": "the folder for the job's tables and progress",
    },
    "--warehouse": {"required": True, "help": "the folder of raw Parquet tables"},
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing some rows"
    },
}


def _get_dialect(args: Namespace) -> Dialect:
    return MULTILINE_DIALECT if args.multiline else DEFAULT_DIALECT


def _create_topic(spark: SparkSession, args: Namespace, name: str) -> Topic:
    options = dict(args.topic_option)
    return (
        KafkaTopic(spark, args.kafka, name, options)
        if args.kafka
        else FolderTopic(spark, name, options)
    )


def _create_serving_store(spark: SparkSession, args: Namespace) -> ServingStore:
    if not args.serving.startswith("jdbc:"):
        return ParquetServing(spark, args.serving)
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return JdbcServing(
        spark,
        args.serving,
        {name: value for name, value in credentials.items() if value},
    )


def _cmd_premium(spark: SparkSession, args: Namespace) -> object:
    """Write each policy's final premium and status."""
    return jobs.run_premium_job(
        spark, args.policies, args.output, dialect=_get_dialect(args)
    )


def _cmd_risk(spark: SparkSession, args: Namespace) -> object:
    """Write each policy's risk score and level."""
    return jobs.run_risk_job(
        spark, args.policies, args.output, dialect=_get_dialect(args)
    )


def _cmd_claims(spark: SparkSession, args: Namespace) -> object:
    """Write each known customer's claim total."""
    return jobs.run_claims_job(
        spark, args.branches, args.policies, args.output, _get_dialect(args)
    )


def _cmd_renew(spark: SparkSession, args: Namespace) -> object:
    """Write each policy's no-claim bonus and renewal premium."""
    claims = clean_claims(read_branches(spark, args.branches, _get_dialect(args)))
    return write_renewals(
        read_result(spark, args.premium, PREMIUM),
        claims,
        BonusScale(*args.years),
        args.output,
    )


def _cmd_publish(spark: SparkSession, args: Namespace) -> object:
    """Publish each CSV record as a JSON message."""
    rate_limit = (
        None
        if args.batch_messages is None
        else Pace(args.batch_messages, args.batch_seconds)
    )
    topic = _create_topic(spark, args, args.topic)
    return {
        "sent": publish(
            args.locations, _FEEDS[args.feed], topic, rate_limit, args.multiline
        )
    }


def _cmd_land(spark: SparkSession, args: Namespace) -> object:
    """Append a topic's new messages to a folder of raw CSV."""
    return land(
        _create_topic(spark, args, args.topic),
        _FEEDS[args.feed],
        args.landing,
        args.strict,
        args.until_silent,
    )


def _cmd_redrive(spark: SparkSession, args: Namespace) -> object:
    """Republish repairable quarantined messages to a topic."""
    redrive(
        get_quarantine_path(args.landing),
        _FEEDS[args.feed],
        _create_topic(spark, args, args.topic),
    )
    return {"sent_to": args.topic}


def _cmd_load(spark: SparkSession, args: Namespace) -> object:
    """Insert premium, claims and risk rows with new keys into the serving tables."""
    return load_results(
        _create_serving_store(spark, args), args.premium, args.claims, args.risk
    )


def _cmd_validate(spark: SparkSession, args: Namespace) -> object:
    """Validate uploaded files and store the result for each."""
    uploads = [
        UploadFolder(spark, location).uploads(_FEEDS[args.feed])
        for location in args.locations
    ]
    return validate_uploads(uploads, Store(spark, args.store)).orderBy(
        "accepted", "file_name"
    )


def _cmd_promote(spark: SparkSession, args: Namespace) -> object:
    """Load new uploads into the processed zone and archive the files."""
    return {"moved": promote(spark, Zones(args.zones), _FEEDS[args.feed])}


def _cmd_run_uploads(spark: SparkSession, args: Namespace) -> object:
    """Run the full pipeline on the files in the raw zone."""
    return full_runs.run_from_uploads(
        Zones(args.zones),
        _create_serving_store(spark, args),
        options=RunOptions(args.retries),
    )


def _cmd_run_topics(spark: SparkSession, args: Namespace) -> object:
    """Run the full pipeline on the policy and claims topics."""
    topics = [
        _create_topic(spark, args, name)
        for name in (args.policy_topic, args.claims_topic)
    ]
    options = RunOptions(args.retries)
    return full_runs.run_from_topics(
        *topics, Zones(args.zones), _create_serving_store(spark, args), options=options
    )


def _cmd_status(spark: SparkSession, args: Namespace) -> object:
    """Show the latest stage attempts of full pipeline runs."""
    return (
        RunLog(spark, Zones(args.zones).status(args.job))
        .attempts()
        .orderBy("started_at", ascending=False)
    )


def _cmd_follow_claims(spark: SparkSession, args: Namespace) -> object:
    """Update the clean claims, customer totals and branch windows from the claims topic."""
    totals = CustomerTotals(
        read_table(spark, args.policies, POLICY, _get_dialect(args))
    )
    store = Store(spark, args.store)
    consume_claims(
        _create_topic(spark, args, args.topic), store, [totals, BranchWindows()]
    )
    return store.read(totals.table).orderBy("total_claim_amount", ascending=False)


def _cmd_follow_risk(spark: SparkSession, args: Namespace) -> object:
    """Update the current risk table from the policy topic."""
    current_risk_df = upsert_current_risk(
        _create_topic(spark, args, args.topic), Store(spark, args.store)
    )
    return current_risk_df.orderBy("updated_at", ascending=False)


def _cmd_query(spark: SparkSession, args: Namespace) -> object:
    """Run a report, a model or a job simulation on a warehouse."""
    result = all_queries()[args.name](spark, args.warehouse)
    if not args.save:
        return result
    result.write.parquet(args.save)
    return {"saved": args.save}


_TRANSPORT_OPTIONS = "--kafka --topic-option"
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], object], str]] = {
    "premium": (_cmd_premium, "--policies --output --multiline"),
    "claims": (_cmd_claims, "--branches --policies --output --multiline"),
    "risk": (_cmd_risk, "--policies --output --multiline"),
    "renew": (_cmd_renew, "--premium --branches --years --output --multiline"),
    "publish": (
        _cmd_publish,
        f"feed locations --multiline --topic {_TRANSPORT_OPTIONS} --batch-messages --batch-seconds",
    ),
    "land": (
        _cmd_land,
        f"feed --topic {_TRANSPORT_OPTIONS} --landing --strict --until-silent",
    ),
    "redrive": (_cmd_redrive, f"feed --landing --topic {_TRANSPORT_OPTIONS}"),
    "load": (_cmd_load, "--premium --claims --risk --serving --user"),
    "validate": (_cmd_validate, "feed locations --store"),
    "promote": (_cmd_promote, "feed --zones"),
    "run-uploads": (_cmd_run_uploads, "--zones --serving --user --retries"),
    "run-topics": (
        _cmd_run_topics,
        f"--policy-topic --claims-topic {_TRANSPORT_OPTIONS} --zones --serving --user --retries",
    ),
    "status": (_cmd_status, "job --zones"),
    "follow-claims": (
        _cmd_follow_claims,
        f"--topic {_TRANSPORT_OPTIONS} --policies --multiline --store",
    ),
    "follow-risk": (_cmd_follow_risk, f"--topic {_TRANSPORT_OPTIONS} --store"),
    "query": (_cmd_query, "name --warehouse --save"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="motorbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _print_result(result: object) -> None:
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    else:
        print(
            json.dumps(
                result,
                default=lambda value: (
                    asdict(value) if is_dataclass(value) else str(value)
                ),
            )
        )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, print its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("motorbook").setLevel(logging.INFO)
    try:
        _print_result(
            args.action(spark or build_session(f"motorbook {args.command}"), args)
        )
    except (
        LayoutError,
        MissingSettingError,
        FileExistsError,
        AnalysisException,
    ) as error:
        print(f"motorbook {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
