"""Models that are trained, saved and applied on Spark."""
