"""Sources of the tessera library."""
