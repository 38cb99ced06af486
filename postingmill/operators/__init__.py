"""DataFrame operators that Spark lacks, or whose built-in equivalents send a skewed key to a single task."""
