"""Data sources: Parquet tables, training and feature files, and the review site."""
