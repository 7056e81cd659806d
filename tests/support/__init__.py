"""Test utilities: table builders, result comparisons and pure Python reference implementations."""
