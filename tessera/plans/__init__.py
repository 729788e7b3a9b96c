"""Plans of the tessera library."""
