"""Models trained on the ratings to benchmark or refine the co-occurrence recommendations."""
