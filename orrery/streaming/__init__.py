"""Structured Streaming jobs: stateful change detection, upserts keyed by text and
running per-location averages, each resumable from its checkpoint."""
