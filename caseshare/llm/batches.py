"""How many texts Python workers get and take on at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

TEXTS_PER_BATCH = 1000   # Spark's own default of 10,000 rows is meant for short values
LETTERS_AT_ONCE = 1 << 20   # bounds memory; texts taken on together share the work on equal words


def bound_text_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size for whole texts and pages; a smaller one stays."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_PER_BATCH:
        spark.conf.set(setting, str(TEXTS_PER_BATCH))


def text_groups(texts: pd.Series, letters: int = LETTERS_AT_ONCE) -> Iterator[pd.Series]:
    """The texts in order, in groups of about ``letters`` characters; a longer text ends its group."""
    before = np.cumsum([0, *(len(text or "") for text in texts)])[:-1]
    for _, group in texts.groupby(before // letters):
        yield group
