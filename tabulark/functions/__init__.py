"""Column expressions. All run in the JVM, except caller-supplied rules, which run as Python UDFs."""
