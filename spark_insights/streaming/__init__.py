"""Structured Streaming versions of the order ingest, monthly sales and feed parsing jobs."""
