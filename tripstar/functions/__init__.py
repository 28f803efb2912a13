"""Column expressions shared by the operators: calendar arithmetic, text
tests and exact decimal means. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""
