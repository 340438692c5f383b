"""Continuous versions of the reports over a landing folder of feed files."""
