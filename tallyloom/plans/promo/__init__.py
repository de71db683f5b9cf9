"""Randomised promotion experiment: A/B test readout, uplift models and targeting."""
