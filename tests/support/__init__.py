"""Test helpers: synthetic data, reference implementations and DataFrame assertions."""
