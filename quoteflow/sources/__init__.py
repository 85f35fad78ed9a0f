"""Readers for landed tables, quote topics and archives."""
