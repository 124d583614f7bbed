"""DataFrame operators: ordered scans, as-of join, change gate, series metrics."""
