"""Reusable, storage-agnostic DataFrame transformations.

Pipeline stages:     embedding, changes, scoring, trimming, group_models, judging, batching, labels
Similarity search:   neighbours (exact), similar and cell_tree (approximate), clustering
Skew-safe grouping:  shards, ordering, incremental, grouped, moments, vector_groups
Executor-side code:  detector, pca, geometry, arrays

Operators that require "materialised" or "stored" rows read them more than once, so pass a table or a checkpoint.
"""
