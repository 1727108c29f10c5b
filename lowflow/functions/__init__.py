"""Column expressions: flow classes, labels, rounding, dates and reprojection.

All are native Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF except the Unicode normal forms in
``lowflow.functions.text``.
"""
