"""likewise: look-alike audience analytics on Spark.

Turns daily device, location and ad-event logs into one sparse binary feature
vector per device, resolves seed identifier lists to devices, exports
labelled training sets, scores and ranks a whole population with a linear
model, and reports feature frequencies, co-occurrence and activity profiles.

Every operator is a function from DataFrames to DataFrames built on Spark's
own functions; jobs in :mod:`likewise.plans` wire them to paths.
"""

__version__ = "0.1.0"
