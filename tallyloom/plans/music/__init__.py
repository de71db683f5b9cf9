"""Music: catalogue checks, listening reports and the track recommender."""
