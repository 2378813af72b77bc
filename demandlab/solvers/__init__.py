"""NumPy solvers that run on small inputs at the end of a Spark job.

Spark filters, aggregates and groups the data first, so each function receives a single zone's
series, the zones of one study, or aggregates whose size depends only on the model.
"""
