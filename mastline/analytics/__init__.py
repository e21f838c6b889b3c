"""Reports on stations, sites and service quality, built on the staged tables and the marts."""
