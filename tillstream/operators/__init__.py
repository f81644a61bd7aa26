"""DataFrame transformations shared by the reports and the streaming jobs."""
