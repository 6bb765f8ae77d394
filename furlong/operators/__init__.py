"""DataFrame transformations for the warehouse and the shared utilities they use."""
