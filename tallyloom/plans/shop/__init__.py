"""An online shop: ingestion, funnels and the item recommender."""
