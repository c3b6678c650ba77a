"""Generic DataFrame transformations that are independent of table and column names."""
