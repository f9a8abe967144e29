"""Column-expression helpers: date parts, safe arithmetic, formatting, CSV fields."""
