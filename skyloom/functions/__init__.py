"""Column expressions. Every function here builds a JVM-side expression; none runs Python per row."""
