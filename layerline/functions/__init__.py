"""Column expressions: CSV field handling, type tests and casts, name rules.

All of them build JVM-side Spark expressions, so they run inside whole-stage
code generation and never move rows through Python.
"""
