"""Streaming and incremental maintenance of the staging tables and the mart."""
