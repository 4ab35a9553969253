"""Structured Streaming jobs that keep warehouse tables up to date.

Each job takes streams of raw rows and returns a `DataStreamWriter`; the caller sets the trigger and starts the query.
No job uses a watermark, because rows can arrive months late and must still be included. Results are independent of
arrival order, batch size and restarts.
"""
