"""Column expressions that use only built-in Spark SQL functions, so they run entirely in the JVM."""
