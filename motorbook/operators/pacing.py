"""Ordered, rate-limited delivery of rows to a consumer."""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from motorbook.functions.columns import integer_divide
from motorbook.operators.ordered import GlobalRanking


@dataclass(frozen=True)
class Pace:
    """At most ``messages`` per batch, with a pause of ``seconds`` between batches."""

    messages: int
    seconds: float = 0.0

    def __post_init__(self) -> None:
        if self.messages < 1 or self.seconds < 0:
            raise ValueError(
                "a batch must be allowed at least one message, and a pause can't be negative"
            )

    def turns(self, batch_numbers: Iterable[int]) -> Iterator[int]:
        """Yield each batch number, sleeping before all but the first."""
        for index, batch_number in enumerate(batch_numbers):
            time.sleep(self.seconds if index else 0)
            yield batch_number


# Limit the policy feed to 10,000 messages per second.
FEED_RATE_LIMIT = Pace(1000, 0.1)


class Batches:
    """Rows sorted once and split into batches sized by a rate limit. Only the last batch can be smaller."""

    def __init__(self, rows: DataFrame, order: Sequence[str], rate_limit: Pace):
        self._ranking = GlobalRanking(rows, order)
        self._order = order
        self.pace = rate_limit
        self.size = self._ranking.size
        self.numbers = range(-(-self.size // rate_limit.messages))

    def numbered(self) -> DataFrame:
        """Return all rows with their row index (``place``) and ``batch`` number, both 0-based."""
        indexed = self._ranking.with_place("place").withColumn(
            "place", col("place") - 1
        )
        return indexed.withColumn(
            "batch", integer_divide(col("place"), self.pace.messages)
        )

    def batch(self, batch_number: int) -> DataFrame:
        """Return one sorted batch. The scan skips the other batches."""
        first_row = batch_number * self.pace.messages + 1
        return self._ranking.between(
            first_row, first_row + self.pace.messages - 1
        ).sort(*self._order)
