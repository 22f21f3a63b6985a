"""Readers and writers for the landed tables, the topics and raw bodies."""
