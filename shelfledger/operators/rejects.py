"""Helpers for quarantining invalid rows instead of failing the job or dropping them."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from shelfledger.functions.columns import first_matching_label


class Split(NamedTuple):
    """Accepted rows, and rejected rows with a `reason` column."""

    accepted: DataFrame
    rejected: DataFrame


def split_by_reason(df: DataFrame) -> Split:
    """Reject rows with a non-null `reason`. Every row appears in exactly one output."""
    return Split(
        df.filter("reason is null").drop("reason"), df.filter("reason is not null")
    )


def split_rejects(df: DataFrame, reject_rules: Mapping[str, Column | str]) -> Split:
    """Reject rows that match any of `reject_rules`, using the first matching rule's name as the `reason`."""
    return split_by_reason(df.withColumn("reason", first_matching_label(reject_rules)))
