"""Readers for the landing zone, archives, text files, the schema registry and the output zone."""
