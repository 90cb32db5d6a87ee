"""DataFrame -> DataFrame operators: relational, keyed, graph, ML and series work."""
