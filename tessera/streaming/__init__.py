"""Streaming of the tessera library."""
