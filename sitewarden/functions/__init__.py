"""Native Spark column expressions for business rules and value conversions."""
