"""Readers and writers for topics, snapshots, saved tables, reports and the model registry."""
