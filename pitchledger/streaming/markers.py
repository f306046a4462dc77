"""Trigger the recurring refresh from a stream of delivery markers."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitchledger.refresh import Refresh
from pitchledger.sources.deliveries import IncompleteDelivery
from pitchledger.streaming.runner import POLL_SECONDS, start_batches

logger = logging.getLogger(__name__)


def refresh_on_markers(
    refresh: Refresh, markers: DataFrame, poll_seconds: float | None = POLL_SECONDS
) -> StreamingQuery:
    """Run a separate refresh for each newly marked delivery, publishing after each run.

    Micro-batches run sequentially, so runs never overlap. The store tracks applied deliveries, so
    duplicate markers and retried batches are no-ops, and a restarted stream resumes at the first
    unfinished delivery. A delivery with a missing extract is logged as an error without stopping
    the stream; a regular refresh picks it up once its files arrive.
    """
    single_delivery_refresh = replace(refresh, deliveries_per_run=1)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        try:
            single_delivery_refresh.catch_up(batch_df)
        except IncompleteDelivery as error:
            logger.error("%s", error)

    return start_batches(markers, process_batch, refresh.store, poll_seconds)
