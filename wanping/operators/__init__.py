"""DataFrame-to-DataFrame operators, each a lazy Spark plan."""
