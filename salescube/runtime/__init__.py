"""Spark runtime utilities: shared storage, size estimation and concurrent actions."""
