"""Column expressions. All are composed from Spark built-in functions and run in the JVM."""
