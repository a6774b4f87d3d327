"""Readers and writers: log files, topics, stored tables, CSV dumps and databases."""
