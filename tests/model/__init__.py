"""Brute-force reference implementations of the queries in plain Python, sharing no code with the library."""
