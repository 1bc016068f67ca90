"""Embedders and judges: the two pluggable model types used by the pipeline stages."""
