"""Reports on the warehouse tables, implemented as DataFrame transformations.

A shared account can have an unbounded number of events, even on a single day, but its number of
days is bounded by the calendar. To limit skew, events are always pre-aggregated to daily or finer
time buckets before applying a window partitioned by person.
"""
