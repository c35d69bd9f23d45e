"""Whole jobs and the named queries built from the operators."""
