"""Structured Streaming jobs for the warehouse and live tables.

Payouts must include all late-arriving events, so none of these jobs uses a watermark. State is persisted
in tables, and each micro-batch is applied idempotently. Combined with checkpointing, this gives
exactly-once semantics regardless of the order in which rows arrive.
"""
