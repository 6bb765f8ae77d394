"""Column expressions shared by the operators: dates, names, keys, decimals and JSON."""
