"""Readers and writers: stored tables, archive files, topics and the issue log."""
