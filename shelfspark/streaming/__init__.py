"""Streaming jobs that keep shelf tables current as raw rows arrive."""
