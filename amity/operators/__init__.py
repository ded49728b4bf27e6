"""Relational building blocks: friend graph, graph algorithms, reviews, listings, ranking."""
