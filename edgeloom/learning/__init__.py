"""Models that learn from the structure of a graph, trained with Spark MLlib."""
