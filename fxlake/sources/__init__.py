"""Readers and writers for the landed raw tables and the typed tables
derived from them."""
