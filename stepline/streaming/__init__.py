"""Streaming targets: tables and totals fed by Structured Streaming, exactly once."""

from stepline.streaming.table import append_stream_to_table, stream_rule_batches, stream_rule_totals
from stepline.streaming.totals import maintain_hourly_totals, maintain_key_counts

__all__ = [
    "append_stream_to_table",
    "maintain_hourly_totals",
    "maintain_key_counts",
    "stream_rule_batches",
    "stream_rule_totals",
]
