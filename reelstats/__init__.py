"""Rating analytics on Spark.

Typed and raw-text inputs for a movie-rating service (users, ratings,
movies and a live rating feed), composable DataFrame operators over them,
and the batch, file and streaming jobs built from those operators.
"""

__version__ = "0.1.0"
