"""Votes and equipment by vote center: matching, the map layer, audits and daily metrics."""
