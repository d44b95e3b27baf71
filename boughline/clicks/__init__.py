"""Click log transformations: parsing, windowed reports, user journeys and audiences."""
