"""Ingest raw files into tables: archives, shapefiles, GeoJSON and equipment sheets."""
