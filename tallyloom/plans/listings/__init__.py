"""Jobs for loading, cleaning and profiling flat listings."""
