"""Models that are fitted, stored and applied with Spark."""
