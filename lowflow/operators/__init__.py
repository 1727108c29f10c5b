"""Generic relational operators over DataFrames.

They take column names as parameters and know nothing about rivers.  Each is a
composition of built-in DataFrame operations chosen to stay robust when one
key holds a large share of the rows: top-1 per group is an aggregate with
map-side partial aggregation rather than a window, and densifying a grid uses a
scalar subquery rather than a cross join.
"""
