"""Structured Streaming jobs over landed feed lines: archiving, tracked ingest, live reports."""
