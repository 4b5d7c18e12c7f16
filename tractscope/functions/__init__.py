"""Column-expression helpers; all of them stay JVM-side and inside codegen."""
