"""Datasets of the project, each a function from DataFrames to a DataFrame."""
