"""Structured Streaming forms of the word-count and scoring jobs: sources read in arrival order, checkpointed
progress, and upsert or side tables as sinks."""
