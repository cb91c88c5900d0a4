"""Stream events into the fact tables, with no cutoff for late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adtally.plans.facts import prepare_facts_for_write
from adtally.plans.progress import report_load
from adtally.schemas import EventKind
from adtally.sources.tables import Warehouse
from adtally.streaming.runner import start


def stream_facts(
    warehouse: Warehouse,
    events: DataFrame,
    campaign: DataFrame,
    kind: EventKind,
    every: str | None = None,
) -> StreamingQuery:
    """Append a fact row for each streamed event with a timestamp and a match in ``campaign``."""

    def write_batch(batch_warehouse: Warehouse, batch: DataFrame) -> None:
        facts = prepare_facts_for_write(batch, campaign, kind.facts)
        report_load(kind.facts.name, batch_warehouse.table(kind.facts).append(facts))

    return start(kind.facts.name, events, warehouse, write_batch, every)
