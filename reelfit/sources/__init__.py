"""Readers for the input data and writers for published results."""
