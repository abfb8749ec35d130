"""Reports on players, clubs, fixtures and the transfer market."""
