"""Model features derived from racing history: form, market, head-to-head records and ratings."""
