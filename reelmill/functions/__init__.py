"""Builders for row-level Spark SQL expressions. Each takes SQL expressions and returns one."""
