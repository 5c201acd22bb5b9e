"""Column expressions shared by every layer. All are built-in Spark functions, so they stay
inside whole-stage code generation."""
