"""The dashboard's five measures, and the datasets behind its three pages."""
