"""Incremental results: Structured Streaming counts and file-by-file upserts."""
