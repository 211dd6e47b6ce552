"""Structured Streaming runners and sinks.

A job is a streaming DataFrame plus a sink.  ``run`` starts it with a
checkpoint; with ``available_now=True`` it drains the input that exists and
stops (a replay or backfill), otherwise it refreshes on a processing-time
trigger until stopped.
"""
