"""Cohort embeddings and plot data: nearest neighbours, principal components, UMAP and feature pairs."""
