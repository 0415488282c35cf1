"""Column expressions shared by the reports: exact money maths, calendar, parsing."""
