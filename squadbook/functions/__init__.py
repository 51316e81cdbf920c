"""Column expressions shared by every job. All of them run inside the JVM."""
