"""Column functions: lenient casts, the calendar, collation and schema hints."""
