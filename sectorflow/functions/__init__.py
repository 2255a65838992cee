"""Column expressions. Arguments are column names or SQL expressions; everything is evaluated in the JVM."""
