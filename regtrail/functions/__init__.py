"""Column expressions for keys, codes, months, links and delimited text. All run in the JVM."""
