"""Season analytics for teams, leagues and managers.

Most functions take the gameweek table as `table`. Several scan it more than once, so pass the
persisted table when available.
"""
