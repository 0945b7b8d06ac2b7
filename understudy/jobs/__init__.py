"""End-to-end batch jobs. Unlike operators, these run Spark actions and write their results."""
