"""Rating, forecasting and clustering models fitted on the gameweek table."""
