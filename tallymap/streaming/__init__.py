"""Structured Streaming jobs that keep the same results as the batch jobs up to date as records and archives arrive.

Late data is never dropped, so there are no watermarks. Every stream converges to the same tables regardless of
arrival order, batching or restarts. Each function returns a stream writer: set a trigger and start it.
"""
