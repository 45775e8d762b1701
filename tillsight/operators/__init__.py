"""Generic DataFrame transformations that take column names and are not tied to any table."""
