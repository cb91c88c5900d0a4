"""Statistical models of click-through rates and ad delivery."""
