"""Turnout by precinct and county: tallies, audits, the map layer and related reports."""
