"""Jobs of the tessera library."""
