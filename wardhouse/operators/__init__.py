"""Domain-agnostic DataFrame transformations.

Each operator stays parallel under heavy key skew; see its docstring for the strategy used.
"""
