"""Native column expressions. Each takes columns, returns a column and is evaluated in the JVM."""
