"""Structured Streaming and incremental batch versions of the sales and yard jobs."""
