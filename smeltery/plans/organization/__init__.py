"""Organization structure: the reporting hierarchy and the collaboration graph."""
