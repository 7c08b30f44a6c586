"""DataFrame operators: quality rules, cleaning, table constraints, KPIs and reports."""
