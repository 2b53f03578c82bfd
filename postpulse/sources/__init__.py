"""Readers and writers: stored tables, topics and replay-safe stores."""
