"""orbitkit: satellite-orbit analytics on Spark DataFrames.

The package turns raw element sets, catalog files, exported tracks and
pair-distance histories into typed DataFrames, propagates orbits with a
vectorised SGP4/SDP4 kernel, and finds pair distances and close passes
with distributed joins.
"""

__version__ = "0.1.0"
