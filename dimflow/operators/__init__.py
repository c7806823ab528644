"""DataFrame operators: columns, joins, the sales star, reports, ordering,
document queries and key handling."""
