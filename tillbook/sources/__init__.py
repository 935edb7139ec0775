"""Readers for the order database's tables and sinks for job output."""
