"""Models trained on the position reports.

Spark reduces the data to sufficient statistics or bounded summaries, and the fitted model is
applied as a column expression, so training needs only a few passes over the reports.
"""
