"""General-purpose DataFrame operators that Spark lacks, independent of the taxi and weather domain."""
