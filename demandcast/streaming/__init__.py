"""Streaming and incremental jobs over arriving sales lines.

* ``lines``: read landed sales lines as a stream with the declared schema.
* ``ingest``: validate, drop exact copies and quarantine, exactly once.
* ``rollup``: monthly units per (period, shop, item), upserted per batch.
* ``daily``: daily units per shop with a lateness allowance and a side output.
* ``store``: batch upserts of a deduplicated line table and of item lags.
"""
