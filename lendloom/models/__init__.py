"""Fitted models (scorecard, trees, calibration) and their training and scoring logic."""
