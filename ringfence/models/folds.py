"""Fold assignment for k-fold cross-validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

N_FOLDS = 4


def assign_fold(text: str) -> Column:
    """Assign a fold from the first hex digit of the text's MD5, so equal texts share a fold. Null counts as empty."""
    return expr(f"bigint(conv(left(md5(coalesce({text}, '')), 1), 16, 10)) % {N_FOLDS}")
