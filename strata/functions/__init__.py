"""Column-level cleansing rules: each takes and returns a Spark Column."""
