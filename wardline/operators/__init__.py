"""Domain-agnostic DataFrame operators that maintain parallelism under data skew."""
