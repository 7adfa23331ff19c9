"""Reports and transformations over the trip table."""
