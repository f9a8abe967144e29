"""DataFrame operators: joins, marts, windows, sets, quality and segments."""
