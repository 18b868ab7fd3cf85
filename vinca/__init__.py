"""vinca: a content-based game recommender, a text assistant and a face camera job, on Spark.

Every operator takes and returns DataFrames and handles all users, utterances or
frames at once. ``vinca.plans`` holds the named jobs that read a folder of tables.
"""

__version__ = "0.1.0"
