"""Generic DataFrame operators that Spark lacks, or whose built-in versions run a heavily skewed group in one task."""
