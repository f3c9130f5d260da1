"""The analyses and table jobs, each a function of DataFrames returning a DataFrame."""
