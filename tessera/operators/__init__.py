"""Operators of the tessera library."""
