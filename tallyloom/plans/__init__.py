"""Batch jobs that apply the operators to the raw tables, with one package per domain."""
