"""Composite jobs that chain operators and publish tables."""
