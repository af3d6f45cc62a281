"""Operators on feature tables: DataFrames with a ``geom`` column (see :mod:`tallymap.functions.geometry`)."""
