"""Structured Streaming versions of the staging, wind-share, alert and fact jobs."""
