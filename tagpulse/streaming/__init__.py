"""Structured Streaming versions of the jobs, each with a checkpoint and a replay-safe sink."""
