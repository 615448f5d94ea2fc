"""SQL statements (DuckDB dialect) that state the results of some queries, used to test them."""
