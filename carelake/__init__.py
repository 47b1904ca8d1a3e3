"""Healthcare analytics on Spark.

Reports, parameterised lookups, loading and validation jobs, and change logs
over patient, treatment, pharmacy and insurance-claim tables, written as
DataFrame functions that Catalyst plans and Spark executes at any scale.
"""

__version__ = "0.1.0"
