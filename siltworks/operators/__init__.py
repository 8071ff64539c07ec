"""DataFrame transformations. The record parsers support both batch and streaming input."""
