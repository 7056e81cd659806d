"""Batch jobs that write persistent output: staged batches, saved models and article tables."""
