"""Generic DataFrame operators for filtering, cleaning, versioning, joins, ranking and rollups."""
