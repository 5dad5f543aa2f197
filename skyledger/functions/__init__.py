"""Column expressions shared by the operators: parsing feed text, clocks and
time zones, and run-log formatting.  All are built-in Spark expressions, so
they stay inside whole-stage code generation."""
