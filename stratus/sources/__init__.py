"""Readers and writers for the stored tables and landed documents."""
