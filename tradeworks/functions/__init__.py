"""Column expressions: labels, codes, currencies and text rules.

All helpers return built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""
