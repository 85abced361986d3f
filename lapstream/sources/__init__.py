"""Where data comes from and goes to: table folders, the lakehouse catalog, topics, landed responses."""
