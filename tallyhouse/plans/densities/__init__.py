"""Kernel density estimation for measurements and other numeric columns."""
