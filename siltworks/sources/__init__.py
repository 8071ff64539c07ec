"""Data sources: message feeds, change files and stored datasets."""
