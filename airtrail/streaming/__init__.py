"""Structured Streaming forms of staging, sessionization and mart refresh."""
