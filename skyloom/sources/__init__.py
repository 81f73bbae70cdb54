"""Readers for the input tables and the field store, always with fixed schemas."""
