"""Column expressions shared by the operators: text measures, path parsing,
personal-data keywords and Spark type names."""
