"""Structured Streaming jobs over the follow/unfollow event log."""
