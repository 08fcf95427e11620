"""End-to-end batch jobs for loading, validation, reporting and publishing. All can be rerun."""
