"""DataFrame transformations that compose with standard Spark SQL operations."""
