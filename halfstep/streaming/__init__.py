"""Structured Streaming forms of the job: stateful averaging, quarantine, upserts."""
