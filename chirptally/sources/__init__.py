"""Readers and writers for input tables, the raw feed, stored results and exports."""
