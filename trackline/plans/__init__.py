"""The models and analyses, as functions from DataFrames to a DataFrame."""
