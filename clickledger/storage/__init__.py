"""Storage layer for marts, keyed tables and scratch space."""
