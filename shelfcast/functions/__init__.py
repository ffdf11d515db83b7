"""Column expressions that run entirely in the JVM and do not trigger Spark jobs."""
