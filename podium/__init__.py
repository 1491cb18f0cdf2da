"""podium: race-result and club-member analytics on Spark.

The package turns irregular race-result workbooks and a club member export
into clean, typed tables, searches and ranks runners, links misspelt names,
and forecasts each runner's next finish time per distance band.  Every
operator is a lazy ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function, so whole seasons and many clubs run as one Spark plan.
"""

__version__ = "0.1.0"
