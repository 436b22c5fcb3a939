"""Disease-surveillance analytics on Spark: prepare case notifications, attach
geography and weather, summarise and forecast monthly case counts."""

__version__ = "0.3.1"
