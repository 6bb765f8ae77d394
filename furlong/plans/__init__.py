"""Batch jobs that chain the operators and write each layer to the warehouse."""
