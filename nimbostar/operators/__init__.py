"""Generic DataFrame operators with no weather-specific logic. None sends all rows of a hot key to a single task."""
