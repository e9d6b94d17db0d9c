"""Bringing a lasting warehouse up to date with files that have landed since its last load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from starloom.plans.loads import StagingTable, append_price_folder, append_tweet_folder
from starloom.plans.warehouse import LoadResult, star_schema_load
from starloom.sources.csvfiles import FILE_NAME
from starloom.sources.warehouse import Warehouse


def refresh_from_landing(wh: Warehouse, tweets: StagingTable, prices: StagingTable, mobility: DataFrame, folder: str,
                         run: str | None = None, mode: str = "keyed", names: str = FILE_NAME) -> LoadResult:
    """Append the price and tweet files in ``folder`` to staging, then load the warehouse from the grown tables.

    Appended bars count as newer than all stored ones.  Rejected tweet records
    go to the warehouse's table ``tweet_quarantine``.  Facts that new rows
    touch change; facts that can't be built again stay as they are.

    Every call adds the files' rows once more, as a bulk load does.  A refresh
    that stopped is resumed by naming its ``run``: what it had committed is
    neither read nor written again.
    """
    run = run or f"refresh-{uuid.uuid4().hex[:12]}"
    if not prices.has(run):
        append_price_folder(prices, folder, run, names)
    if not (tweets.has(run) and wh.written_by(f"tweet_quarantine/b={run}", run)):
        append_tweet_folder(tweets, folder, wh, run, names)
    return star_schema_load(wh, tweets.read(), prices.read(), mobility, run, mode)
