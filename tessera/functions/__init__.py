"""Functions of the tessera library."""
