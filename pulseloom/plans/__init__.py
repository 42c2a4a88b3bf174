"""Query plan helpers that tolerate data skew and executor loss, and the dependency graph of derived tables."""
