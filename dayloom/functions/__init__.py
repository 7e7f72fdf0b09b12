"""Column expressions built from Spark built-ins (JVM side, codegen friendly)."""
