"""Data quality: the five pre-reporting checks, constraint audits, and duplicate detection."""
