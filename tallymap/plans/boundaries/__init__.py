"""Precinct geometry: simplification, validation, dissolving and tiling."""
