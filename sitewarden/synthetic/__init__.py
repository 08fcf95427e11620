"""Seeded synthetic data at any scale, with defect injection, for testing load and data checks."""
