"""Tests that compare the jobs with plain SQL and row-by-row reference models, on provided and synthetic tables."""
