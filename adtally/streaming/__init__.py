"""Structured Streaming jobs that keep warehouse tables up to date.

No job uses a watermark: events can arrive weeks late or be timestamped years in the future, so any
watermark would drop data. State is stored in the tables instead. Results do not depend on row
order, batch boundaries or restarts.

Each micro-batch writes only its changes. Tables with mutable rows use ``MergeOnReadTable``: read
through it to include the latest batches, or compact those batches into the base table first.
"""
