"""Registry of streaming jobs and their source tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.plans.daily import daily_ledger
from adtally.plans.ledger import MergeOnReadTable
from adtally.schemas import (
    AD_CLICKS,
    AD_IMPRESSIONS,
    CAMPAIGN,
    CAMPAIGN_UPDATES,
    EVENT_FEED,
    EVENT_KINDS,
    TableSpec,
)
from adtally.sources.inputs import Sources
from adtally.sources.tables import Warehouse
from adtally.streaming.alerts import stream_budget_alerts
from adtally.streaming.campaigns import CURRENT_CAMPAIGNS, stream_campaign_upserts
from adtally.streaming.clicks import UNMATCHED_CLICKS, stream_unmatched_clicks
from adtally.streaming.counts import (
    ON_TIME_COUNTS,
    SLIDING_CTR,
    stream_closed_days,
    stream_daily_counts,
    stream_sliding_ctr,
)
from adtally.streaming.facts import stream_facts
from adtally.streaming.feed import FEED_COUNTS, stream_event_feed
from adtally.streaming.following import load_then_follow
from adtally.streaming.runner import read_stream


@dataclass(frozen=True)
class StreamJob:
    """A job definition with its streaming inputs, static inputs and merge-on-read outputs."""

    function: Callable[..., StreamingQuery]
    streamed: tuple[TableSpec, ...]
    fixed: tuple[TableSpec, ...] = ()
    ledgers: tuple[MergeOnReadTable, ...] = ()

    def start(
        self,
        warehouse: Warehouse,
        landing_dir: str,
        sources: Sources,
        every: str | None = None,
    ) -> StreamingQuery:
        streams = [
            read_stream(warehouse.spark, landing_dir, spec) for spec in self.streamed
        ]
        return self.function(
            warehouse, *streams, *map(sources.read, self.fixed), every=every
        )

    def fold(self, warehouse: Warehouse) -> None:
        """Compact pending changes into their base tables. Call only while the job is stopped."""
        for table in self.ledgers:
            table.fold(warehouse)


_EVENT_TABLES = (AD_IMPRESSIONS, AD_CLICKS)
STREAM_JOBS = {
    **{
        kind.facts.name: StreamJob(
            partial(stream_facts, kind=kind), (kind.source,), (CAMPAIGN,)
        )
        for kind in EVENT_KINDS
    },
    **{
        kind.daily.name: StreamJob(
            partial(stream_daily_counts, kind=kind),
            (kind.source,),
            (CAMPAIGN,),
            (daily_ledger(kind),),
        )
        for kind in EVENT_KINDS
    },
    "star_schema": StreamJob(
        load_then_follow,
        (EVENT_FEED,),
        (CAMPAIGN, *_EVENT_TABLES),
        tuple(map(daily_ledger, EVENT_KINDS)),
    ),
    "closed_days": StreamJob(
        stream_closed_days, (AD_IMPRESSIONS,), ledgers=(ON_TIME_COUNTS,)
    ),
    "sliding_ctr": StreamJob(stream_sliding_ctr, _EVENT_TABLES, ledgers=(SLIDING_CTR,)),
    "event_feed": StreamJob(stream_event_feed, (EVENT_FEED,), ledgers=(FEED_COUNTS,)),
    "current_campaigns": StreamJob(
        stream_campaign_upserts, (CAMPAIGN_UPDATES,), (CAMPAIGN,), (CURRENT_CAMPAIGNS,)
    ),
    "budget_alerts": StreamJob(stream_budget_alerts, (AD_IMPRESSIONS,), (CAMPAIGN,)),
    "unmatched_clicks": StreamJob(
        stream_unmatched_clicks,
        (AD_CLICKS, AD_IMPRESSIONS),
        ledgers=(UNMATCHED_CLICKS,),
    ),
}


def register_current_views(warehouse: Warehouse) -> None:
    """Like ``Warehouse.register_views``, but merge-on-read views include pending changes."""
    warehouse.register_views()
    for table in (table for job in STREAM_JOBS.values() for table in job.ledgers):
        if warehouse.has(table.changes.name):
            partitioning = table.spec.partitioning
            df = table.read(warehouse)
            df = (
                df.withColumn(partitioning.column, F.expr(partitioning.expression))
                if partitioning
                else df
            )
            df.createOrReplaceTempView(table.spec.name)
