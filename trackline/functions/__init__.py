"""Column expressions: keys, text typing, numeric helpers and spherical geometry."""
