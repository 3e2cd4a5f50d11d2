"""Column expressions shared by the reports and change jobs (all JVM built-ins)."""
