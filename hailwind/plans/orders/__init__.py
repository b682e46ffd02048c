"""Order extracts from a paginated API, and a table with the latest version of each order."""
