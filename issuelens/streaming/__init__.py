"""Structured Streaming jobs. The transforms are the batch operators; only
sources, sinks, checkpoints and micro-batch writes live here."""
