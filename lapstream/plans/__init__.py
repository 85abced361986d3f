"""Batch jobs: compositions of operators that produce the pipeline's tables."""
