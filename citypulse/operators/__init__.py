"""DataFrame-to-DataFrame operators.

Operators take DataFrames and parameters and return lazy DataFrames. They never
create sessions, register views, cache or collect; callers decide what to store.
"""
