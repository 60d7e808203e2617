"""Column expressions shared by the operators: dates, URLs and time zones."""
