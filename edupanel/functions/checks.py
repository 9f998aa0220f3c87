"""Turning findings frames into failures."""

from __future__ import annotations

from pyspark.sql import DataFrame


class DataCheckError(ValueError):
    """Raised when a validation finds rows that break a rule."""


def fail_if_any(findings: DataFrame, message: str, sample: int = 10) -> None:
    """Raise ``DataCheckError`` if ``findings`` has rows, saying how many and quoting ``sample`` of them."""
    rows = findings.limit(sample).collect()
    if rows:
        shown = "; ".join(str(r.asDict()) for r in rows)
        raise DataCheckError(f"{message} ({findings.count()} rows): {shown}")
