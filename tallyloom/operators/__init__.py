"""Reusable, schema-agnostic DataFrame transformations and model training routines."""
