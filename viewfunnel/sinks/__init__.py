"""Writers of the published report and of derived tables."""
