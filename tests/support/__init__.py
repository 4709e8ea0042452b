"""Test helpers: comparison utilities, synthetic tables and row-by-row reference implementations of the rules."""
