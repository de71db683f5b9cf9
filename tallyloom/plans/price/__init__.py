"""The flat price model: datasets, training, improvement and scoring."""
