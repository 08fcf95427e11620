"""The six reporting views and their top-ten lists."""
