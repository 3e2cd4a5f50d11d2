"""Change jobs: requests from the API's log applied as set-based jobs.

Each job returns one outcome row per distinct request (accepted or the first
failing reason) and can write the new versions of the tables it changes.
"""
