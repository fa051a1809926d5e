"""Query plans: each function reads the shop's tables under a folder and
returns the report as a DataFrame. A SQL statement of the result (DuckDB dialect, tables
registered as views under their names) sits beside the plans it checks."""
