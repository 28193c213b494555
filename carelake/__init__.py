"""carelake: a Spark-native claims warehouse.

Raw member and claim extracts are staged, conformed into a member dimension
and admission/readmission facts, checked, and summarised into readmission
reports and a set of claims analytics. Every job is a function from
DataFrames (or a data folder) to a DataFrame, so Catalyst plans the whole
chain and the work runs on the executors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
