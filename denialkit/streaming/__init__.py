"""Structured Streaming jobs that keep the denial tables current as claims arrive."""
