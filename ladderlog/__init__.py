"""Fantasy-league standings on Spark: a snapshot log, a gameweek table and reports over both."""

__version__ = "0.1.0"
