"""Reads of stored tables and assembly of landed service responses."""
