"""Data sources and sinks: landing zones, archives and the warehouse."""
