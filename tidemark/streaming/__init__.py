"""Structured Streaming front end: capture runs driven by extract deliveries."""

from tidemark.streaming.deliveries import (
    DeliveryCapture,
    processed_runs,
    running_change_counts,
    skipped_deliveries,
    start_delivery_capture,
)

__all__ = ["DeliveryCapture", "processed_runs", "running_change_counts", "skipped_deliveries", "start_delivery_capture"]
