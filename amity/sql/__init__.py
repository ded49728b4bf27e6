"""The SQL surface: catalog views of the inputs, SQL functions and SQL forms of the jobs.

For teams that query with ``spark.sql``: ``register_views`` names the input
tables, ``register_functions`` adds the list-scoring functions, and the
statements in ``statements`` are the jobs written as SQL over those names.
"""
