"""Iterative and multi-stage plans: k-means, graph search, interpolation, map tiles."""
