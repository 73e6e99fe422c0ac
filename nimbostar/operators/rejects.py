"""Separate rejected rows so that valid rows can continue through the pipeline."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull


class SplitResult(NamedTuple):
    passed: DataFrame
    rejected: DataFrame


def split_rejects(df: DataFrame, reason_col: str) -> SplitResult:
    """Split rows on a rejection reason column, such as one built by ``concat_flagged_names``.

    Rows with a null reason pass and all others are rejected. Only rejected rows keep the reason column.
    """
    return SplitResult(
        df.filter(isnull(reason_col)).drop(reason_col), df.filter(isnotnull(reason_col))
    )
