"""Column expressions that use only Spark built-ins, so they stay within whole-stage codegen.

Expressions shared by every job are written as SQL strings, which take one JVM call instead of
several per operator. This keeps planning time low for small batches.
"""
