"""Holdings marts: assets under management, exposures and position history."""
