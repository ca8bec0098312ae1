"""Sinks: idempotent micro-batch folders, exactly-once callbacks, text files."""
