"""Column expressions for data cleaning and metrics. All use Spark built-in functions and run in the JVM."""
