"""Column expressions shared by the jobs: text, phones, calendar keys, times, id lists, percents.

Every helper returns a built-in Spark `Column`, so it runs inside whole-stage code generation on
the executors; none of them calls back into Python.
"""
