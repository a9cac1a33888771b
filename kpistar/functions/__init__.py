"""Column expressions shared by the operators: calendar, money, status."""
