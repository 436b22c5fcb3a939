"""DataFrame -> DataFrame operators: case cleaning, geography, nearest
station, weather flattening, seasonal least squares, repeated rows, and the
join and lineage helpers they share."""
