"""Readers and writers: tables, keyed record folders or topics, quarantine and text sinks."""
