"""Storage layer: tables, views, exports and scratch space."""
