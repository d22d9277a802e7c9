"""Structured Streaming jobs for ongoing replication and monitoring after the bulk copy."""
