"""Experiments that fit or stress-test models for analysis. None of them saves a model."""
