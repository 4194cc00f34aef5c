"""Penalised logistic regression, with thousands of fits sharing each pass over the data."""
