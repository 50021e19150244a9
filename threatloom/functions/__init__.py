"""Row-level column expressions for parsing, lookups and labeling, evaluated in the JVM."""
