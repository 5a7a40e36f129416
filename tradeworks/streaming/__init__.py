"""Structured Streaming jobs over the mail outbox and document status events."""
