"""DataFrame-to-DataFrame operators: joins, checks, table maintenance, search."""
