"""Storage layer: published report tables, file exports and shared scratch space."""
