"""Column functions that use only built-in Spark expressions and ignore the session time zone.

Here and elsewhere, expressions repeated across many columns are written as SQL strings. A SQL
string takes a single JVM call, whereas each Column operator takes several.
"""
