"""Maintain the history table of policy premiums and risk scores (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from motorbook.functions.rating import STANDARD_TARIFF, Tariff
from motorbook.operators.history import build_policy_versions
from motorbook.operators.messages import rate_messages
from motorbook.schemas import MONEY, PRICE
from motorbook.scratch import materialize
from motorbook.sources.store import Store, Table

HISTORY = Table(
    "policy_history",
    "id bigint, version_no int, valid_from timestamp, valid_to timestamp, "
    f"base_premium {MONEY}, final_premium {PRICE}, risk_score int, messages bigint",
)


def rebuild_policy_history(
    messages: DataFrame, store: Store, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Rebuild the history table from all policy messages and return it.

    Uses a full refresh because a late-arriving message can change any earlier version.
    """
    rated_df = materialize(rate_messages(messages, tariff))
    with store.change() as txn:
        txn.replace(HISTORY, build_policy_versions(rated_df))
    return store.read(HISTORY)
