"""Scoring, training and evaluation for runner ranking models."""
