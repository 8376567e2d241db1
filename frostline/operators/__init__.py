"""DataFrame-to-DataFrame transformations.

Readings may be heavily skewed towards one station. They are therefore reduced by a map-side
aggregate, or split into time slices, before anything groups by station alone. The rows per station
in any one task are then bounded by the time span covered rather than by the number of readings.
"""
