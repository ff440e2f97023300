"""Exceptions and validation helpers for job settings and inputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


class MissingSettingError(ValueError):
    """A job was started without a required location or setting."""


class LayoutError(ValueError):
    """A table's schema doesn't have the columns that a job requires."""


class ConcurrentChangeError(RuntimeError):
    """Another writer committed first. Nothing was changed, so the job is safe to retry."""


class OutOfOrderError(RuntimeError):
    """A topic received messages with lower offsets than some that were already consumed."""


def require_settings(**settings: object) -> None:
    """Raise a single error listing every setting that is ``None`` or empty."""
    missing = [name for name, value in settings.items() if not value]
    if missing:
        raise MissingSettingError(f"not set: {', '.join(missing)}")


def require_locations(kind: str, locations: Sequence[str | None]) -> None:
    """Like ``require_settings``, for a list of locations of one kind. At least one is required."""
    if isinstance(locations, str):
        raise TypeError(f"expected a list with a path per {kind}")
    require_settings(
        **{
            f"{kind} {index}": path
            for index, path in enumerate(locations or [None], start=1)
        }
    )


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise a single error listing every missing column. Names are case-sensitive."""
    actual_columns = set(df.columns)
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise LayoutError(f"required columns are missing: {', '.join(missing)}")
    return df
