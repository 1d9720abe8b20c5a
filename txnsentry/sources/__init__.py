"""Readers and writers for stored tables, the vector collection and the alert log."""
