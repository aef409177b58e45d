"""Visit reports: sessionization, navigation and checkout attribution."""
