"""DataFrame transformations that do not reference storage paths or publish tables."""
