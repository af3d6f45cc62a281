"""Spatial analysis of vote centers and precincts: containment, proximity and adjacency."""
