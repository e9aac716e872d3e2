"""Graph analysis of the city, with zones as nodes and trips as edges."""
