"""Quarantine tables for rejected rows, so that no data is dropped silently."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywick.sources.scratch import write_measured

logger = logging.getLogger(__name__)


def write_quarantine(rejected_rows: DataFrame, path: str, description: str) -> None:
    """Overwrite the Parquet table at ``path`` with ``rejected_rows``, and log a warning if there are any."""
    count = write_measured(rejected_rows, path, "overwrite", count=F.count("*"))[
        "count"
    ]
    if count:
        logger.warning("%d %s set aside in %s", count, description, path)
