"""Structured Streaming jobs that incrementally update a store's tables.

No job uses a watermark, because late data must never be dropped: results depend only on which rows
have arrived, not on arrival order, batch size or restarts. Spark state is used only where it is
bounded by the number of seats or dates; anything that grows with the feed is stored in a table.
"""
