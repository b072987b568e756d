"""A taxi trip warehouse on Apache Spark that builds a star schema and reports from CSV files."""
