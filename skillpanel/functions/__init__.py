"""Column expressions for job posting fields. All run natively in the JVM, without Python UDFs."""
