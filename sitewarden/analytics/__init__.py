"""Analyses beyond the standard reports: backlog, item histories, risk, trends and training."""
