"""Relational building blocks the jobs share."""
