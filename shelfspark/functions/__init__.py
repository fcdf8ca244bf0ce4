"""Column expressions: parsing, brand names and rounding. All run in the JVM."""
