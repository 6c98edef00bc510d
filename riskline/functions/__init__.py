"""Column expressions shared by batch and streaming plans.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python at run time.
"""
