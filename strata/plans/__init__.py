"""The warehouse: Silver cleansing, the Gold star schema, quality checks,
verification, analytical reports and models."""
