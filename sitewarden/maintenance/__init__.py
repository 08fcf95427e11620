"""Incremental updates of stored tables from data deliveries, avoiding full reloads."""
