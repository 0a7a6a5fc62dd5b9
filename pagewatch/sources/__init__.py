"""Readers and writers of the log, the feed capture, the API access log and
the stored tables."""
