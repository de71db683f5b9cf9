"""Nearest-neighbour search over stored item vectors."""
