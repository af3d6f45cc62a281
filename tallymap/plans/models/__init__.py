"""Models for precinct vote forecasting, vote center demand and precinct clustering."""
