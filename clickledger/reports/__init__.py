"""Reports on attribution credit, journeys, audiences and trends."""
