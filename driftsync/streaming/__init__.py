"""Structured Streaming versions of the extract jobs: upsert, dedupe, week counts, quarantine."""
