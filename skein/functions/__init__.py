"""Column-expression builders.  Everything here stays inside Catalyst."""
