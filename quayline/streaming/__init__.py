"""Structured Streaming: checkpointed file ingest and the change-data folds."""
