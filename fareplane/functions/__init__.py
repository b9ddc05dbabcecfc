"""Column-expression helpers shared by the operators.

Each helper returns a native Spark ``Column`` so the work stays inside
whole-stage code generation; none of them uses a Python UDF.
"""
