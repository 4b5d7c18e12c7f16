"""tractscope: located-event analytics on Spark.

Joins outage points and power lines to census-tract polygons, turns long survey
tables into per-tract features, rolls events up by tract, profiles and
correlates the result, and fits and validates models on it.  Every pass over
rows is a DataFrame job; only model-sized state (p x p matrices, coefficient
vectors) reaches the Spark driver.
"""

__version__ = "0.1.0"
