"""Fixtures for the tests; they live in support.py so other folders can reuse them."""

from support import odd_dir, small_dir, spark

__all__ = ["odd_dir", "small_dir", "spark"]
